"""Run each operator on a corpus directory and report metrics per document, page or source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from wayfold.llm.alignment import Aligner, with_link_support
from wayfold.llm.bpe import BpeTokenizer
from wayfold.llm.corpus import is_held_out, read_corpus_table
from wayfold.llm.divergence import audit_sources
from wayfold.llm.exact_dedup import find_exact_duplicates
from wayfold.llm.language_id import fit_language_model
from wayfold.llm.lm_scoring import fit_word_model
from wayfold.llm.minhash import minhash_duplicates
from wayfold.llm.mixing import Mixture, cycled_weights, mix_sources
from wayfold.llm.quality import fit_quality_filter
from wayfold.llm.secret_scan import STRONG_KINDS, find_secrets
from wayfold.llm.shingles import MinHashConfig
from wayfold.llm.simhash import near_duplicates
from wayfold.llm.suffix_dedup import remove_repeated_passages
from wayfold.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table

# Default URL filter rules, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training.

    ``rejected`` marks texts that are too far from the nearest language to be classified as it.
    """
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", is_held_out(3)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return model.identify(docs).select(
        "doc_id",
        "held_out",
        col("nearest").alias("lang_pred"),
        col("cosine").alias("score"),
        (col("language") != col("nearest")).alias("rejected"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize_documents(
        _read_documents(spark, data_dir), BpeTokenizer(vocabulary)
    ).drop("ids")


def tokenize_documents(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return each row's token ``ids``, with the count and digests of :func:`bpe_round_trip`.

    Null text has no tokens, and duplicate rows are preserved. Extra input columns are dropped
    regardless of their names. Empty input returns no rows.
    """
    tokenized = docs.select("doc_id", tokenizer.round_trip("text").alias("both"))
    return tokenized.select("doc_id", "both.*").select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and flag the one to keep."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("row_key")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate component."""
    components = near_duplicates(_read_documents(spark, data_dir)).drop("row_key")
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the standard mix takes from each document, with its source's target."""
    return build_standard_mix(_read_documents(spark, data_dir, "source")).usage()


def build_standard_mix(docs: DataFrame) -> Mixture:
    """Build a mix of 1.5x the word count, cycling source weights 5, 2, 1, with at most 2 epochs."""
    return mix_sources(docs, cycled_weights(5, 2, 1), scale=1.5, max_epochs=2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the default URL rules. Unmatched pages are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, build_rule_table(spark, URL_RULES)).drop("url")


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability, holding a fifth of the documents out of training."""
    docs = _read_documents(spark, data_dir)
    model = fit_word_model(docs.filter(~is_held_out(5)))
    return model.score(docs).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong findings.

    An ``assign`` span runs from the key name, such as ``token``, to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return find_secrets(_read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 100+ bytes; return per-document counts and a kept-text digest."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, filter result and matching learned rule, if any."""
    docs = _read_documents(spark, data_dir)
    quality_filter = fit_quality_filter(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_filter.judge(docs).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate components at 80% Jaccard similarity of word bigrams."""
    components = minhash_duplicates(
        _read_documents(spark, data_dir), MinHashConfig(shingle_words=2)
    )
    return components.drop("row_key")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise distances and the ten most distinctive terms of each language's sources."""
    audit = audit_sources(_read_documents(spark, data_dir, "lang", "source"))

    def to_report_rows(part_name: str, df: DataFrame, item_col: str) -> DataFrame:
        label_cols = lit(part_name).alias("part"), col(item_col).alias("item")
        return df.select("lang", "source", *label_cols, "value", "rank")

    terms = to_report_rows("term", audit.distinctive_terms(), "term")
    return to_report_rows("pair", audit.distances(), "other").union(terms)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's alignment of byte-level tokens to pieces, with link support."""
    summaries = Aligner().summaries(_read_documents(spark, data_dir))
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    with_support = with_link_support(
        summaries.withColumn("groups_sha256", digest).drop("groups")
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return with_support.select("doc_id", *count_cols, "groups_sha256", "n_overlaps")


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )
