"""Exact deduplication using an extendible hash index on shared storage.

Each text is shuffled once, to the task that owns its hash range. That task resolves hash
collisions by chaining, comparing texts byte by byte, and writes its index pages. A large group of
duplicates fills overflow pages owned by different tasks. Each of those pages stores its distinct
texts once, so the chains of a bucket can also be matched byte by byte across pages.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    lit,
    octet_length,
    rank,
    replace,
    row_number,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wayfold.llm.corpus import (
    WHITE_SPACE,
    select_kept_documents,
    row_identity,
    dedup_order,
    text_or_empty,
)
from wayfold.llm.expressions import integer_divide
from wayfold.llm.hash_directory import plan_directory
from wayfold.session import task_count
from wayfold.sources.scratch import materialize

# Size of an index row, excluding its text.
_ENTRY_BYTES = 64


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = 32 << 20, hash_bits: int = 63
) -> DataFrame:
    """Group ``docs`` by text, ignoring whitespace and treating null as empty.

    Returns one row per input row, with only ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the text without whitespace) and ``row_key``. Each group keeps the row with
    the most code points, breaking ties by lowest ID, nulls last. Exactly one row is kept even if
    rows are identical. Empty input yields no rows. Neither ``bucket_bytes`` nor ``hash_bits``
    (at most 63) affects the results.
    """
    index = materialize(_index_pages(docs, bucket_bytes, hash_bits))
    sort_key = struct((-col("length")).alias("shortness"), dedup_order().alias("row"))
    page_groups = index.groupBy("page", "hash", "link").agg(
        count("*").alias("rows"),
        F.min(sort_key).alias("best"),
        F.max("key").alias("key"),
    )
    text_window = Window.partitionBy(
        "hash", "key", when(col("key").isNull(), col("link"))
    )
    groups = page_groups.select(
        "page",
        "hash",
        "link",
        F.sum("rows").over(text_window).alias("group_size"),
        F.min("best").over(text_window)["row"].alias("keeper"),
    )
    return index.join(groups, ["page", "hash", "link"]).select(
        "row_key.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row_no") == col("keeper.row_no")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their columns."""
    return select_kept_documents(docs, find_exact_duplicates(docs))


def _index_pages(docs: DataFrame, bucket_bytes: int, hash_bits: int) -> DataFrame:
    """Assign each row a ``page``, ``hash`` and ``link`` (its text's collision chain position)."""
    row_key, row_no = row_identity(docs)
    length = F.length(text_or_empty()).alias("length")
    dedup_key = text_or_empty()
    for space in WHITE_SPACE:
        dedup_key = replace(dedup_key, lit(space))
    entries = docs.select(row_key, length, dedup_key.alias("key")).withColumns(
        {
            "hash": shiftrightunsigned(xxhash64("key"), 64 - hash_bits),
            "bytes": octet_length("key").cast("long") + _ENTRY_BYTES,
        }
    )
    directory = plan_directory(entries, hash_bits, bucket_bytes)
    n_tasks = task_count(docs.sparkSession)
    partitioned = (
        entries.withColumn(
            "page", directory.page_of(col("hash"), col("row_key.digest"))
        )
        .withColumn(
            "owner",
            integer_divide(col("page") * n_tasks, directory.n_pages).cast("int"),
        )
        .repartitionById(n_tasks, "owner")
    )
    chain_window = Window.partitionBy("owner", "page", "hash").orderBy("key")
    ranked = partitioned.withColumns(
        {
            "link": dense_rank().over(chain_window),
            "heads_link": row_number().over(chain_window) == rank().over(chain_window),
        }
    )
    return ranked.select(
        "page",
        "hash",
        "link",
        when(col("heads_link") & directory.overflows(col("hash")), col("key")).alias(
            "key"
        ),
        sha2("key", 256).alias("text_sha256"),
        "length",
        "row_key",
        row_no,
    )
