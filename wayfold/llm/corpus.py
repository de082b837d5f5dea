"""Corpus table access and shared helpers for word splitting, row identity and result columns.

A documents table requires ``doc_id`` and ``text`` columns. Ids may be null or duplicated: every
row is a separate document, and null text is treated as empty. Each text is processed whole, so a
task needs up to about 50 times the size of the longest text in memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    xxhash64,
)

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# For operators that materialize every step: delete a step's shuffle files as soon as it finishes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents``, ``labels`` or ``pages`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def extract_words(text: Column) -> Column:
    """Split text into an array of whitespace-delimited words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def is_held_out(n_folds: int) -> Column:
    """Deterministically flag one in ``n_folds`` ids as held out. Null ids are never held out."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(1)


def row_identity(docs: DataFrame) -> list[Column]:
    """Return two compact key columns that identify a row without carrying its text.

    ``row_key`` combines the id with a hash of all columns, and :func:`join_documents` uses it to
    look up the full row. ``row_no`` also distinguishes identical rows, but is only stable once
    materialized.
    """
    hash_inputs = [
        expr
        for c in _quoted_columns(docs.columns)
        for expr in (c.cast("string"), c.isNull())
    ]
    return [
        struct("doc_id", xxhash64(*hash_inputs).alias("digest")).alias("row_key"),
        monotonically_increasing_id().alias("row_no"),
    ]


def dedup_order() -> Column:
    """Return a unique sort key for rows with a :func:`row_identity`: by ``doc_id``, nulls last."""
    doc_id = col("row_key.doc_id")
    return struct(
        doc_id.isNull().alias("no_id"), doc_id, col("row_key.digest"), "row_no"
    )


def join_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Join ``selected`` to ``docs`` on ``row_key``, adding each document as the struct ``row``."""
    # Match the join key types exactly: even a nullability mismatch would shuffle the texts twice.
    row_key = (
        row_identity(docs)[0].cast(selected.schema["row_key"].dataType).alias("row_key")
    )
    keyed_docs = docs.select(
        row_key, struct(*_quoted_columns(docs.columns)).alias("row")
    )
    return keyed_docs.dropDuplicates(["row_key"]).join(selected, "row_key")


def select_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the documents that deduplication marked as ``kept``, with all their columns."""
    return join_documents(docs, dedup_results.filter("kept").select("row_key")).select(
        "row.*"
    )


def unpack_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name.

    Using a generator evaluates the struct only once, even with a downstream filter on its fields.
    """
    field_names = set(df.select(struct_col).schema[0].dataType.names)
    other_cols = _quoted_columns(
        [name for name in df.columns if name.lower() not in field_names]
    )
    return df.select(*other_cols, inline(array(struct_col)))


def _quoted_columns(names: list[str]) -> list[Column]:
    return [col("`" + name.replace("`", "``") + "`") for name in names]
