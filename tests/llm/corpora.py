"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.rows import frame

TEXT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "KEPT block bytes cosine count epoch findings fingerprint hash host ids key length link "
    "n_words origin page path range row row_key row_no rule size start verdict weight word with.dot"
).split()


def prose(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi nu pe ra si to é ß"
) -> str:
    """Generate random words of one to three syllables, with occasional line breaks."""
    choices = syllables.split()
    words = ("".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(n_words))
    return "".join(word + rng.choice(" " * 14 + "\n") for word in words).strip()


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank and unusual text, duplicates, and null/reused/extreme ids."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "x",
        "1234 !?",
        "Ünï\u00a0cödé\u2003 😀 \x1c\x85 İ ΟΔΟΣ",
        "a\x00b",
    ]
    duplicate_row_text = prose(rng, 40)
    shared_text = prose(rng, 40)
    return [
        *enumerate(texts, first_id),
        *[(first_id + 50, duplicate_row_text)] * 2,
        (first_id + 50, prose(rng, 30)),
        (None, shared_text),
        (None, None),
        (2**63 - 1, shared_text),
        (-(2**63), prose(rng, 25)),
    ]


def make_texts_df(
    spark: SparkSession, rows: list[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to test for name collisions."""
    return with_colliding_columns(frame(spark, rows, schema))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit("extra") for name in COLLIDING_COLUMN_NAMES}
    return df.withColumns(extra_columns | {"a_map": create_map(lit(1), lit(2))})


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
