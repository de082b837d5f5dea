"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage consumes the full output of the previous one, and all but the last return the columns of
``documents``. Null text is treated as empty, so the first stage drops it. Rows with a null id or
source are processed normally, and empty input produces empty output. Extra columns pass through
unchanged, regardless of name, until the last stage. The second stage also removes duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wayfold.llm.bpe import BpeTokenizer
from wayfold.llm.corpus import read_corpus_table
from wayfold.llm.exact_dedup import drop_exact_duplicates
from wayfold.llm.quality import fit_quality_filter
from wayfold.llm.queries import build_standard_mix, tokenize_documents
from wayfold.llm.simhash import drop_near_duplicates
from wayfold.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality checks or the rules learned from ``labels``."""
    return fit_quality_filter(docs, read_corpus_table(spark, sf_dir, "labels")).keep(
        docs
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each cluster linked by SimHash Hamming distance <= 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return each document once per epoch that samples it, truncated to the sampled words."""
    return (
        build_standard_mix(docs)
        .documents()
        .withColumn("n_chars", length("text").cast("long"))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text."""
    return tokenize_documents(docs, BpeTokenizer())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_dedup", keep_one_near_copy),
    ("source_mix", mix_to_target_weights),
    ("bpe_round_trip", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
