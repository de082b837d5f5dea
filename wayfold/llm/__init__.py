"""Text corpus preparation for language models: filtering, deduplication, mixing, tokenization."""
