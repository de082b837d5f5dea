"""Candidate pairs from a self-join on bucket, with skewed buckets salted across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    struct,
    xxhash64,
)

from wayfold.operators.hot_keys import aggregate_after_join, join_sparse_summary
from wayfold.session import spread
from wayfold.sources.scratch import materialize_with_sum

ROWS_PER_TILE = 1000


class SharedBuckets:
    """Rows of each ``bucket`` with multiple owners, materialized for a self-join.

    If ``involving`` is set, at least one row of each pair must satisfy that predicate. With
    ``merge_copies``, identical rows are deduplicated and their count is stored in ``copies``.

    Per-bucket counts are computed first to keep the join cost proportional to its output:

    * single-owner buckets, the common case, are filtered out before the join;
    * rows of a bucket's majority owner are not compared with each other;
    * skewed buckets are split into tiles of about ``rows_per_tile`` rows per side.

    Unless ``is_crowded`` is true, pairing takes at most ``rows_per_tile`` comparisons per row.
    """

    def __init__(
        self,
        rows: DataFrame,
        owner_col: str,
        *,
        involving: Column | None = None,
        merge_copies: bool = False,
        rows_per_tile: int = ROWS_PER_TILE,
    ):
        tagged = rows.select(
            "bucket",
            struct(*(name for name in rows.columns if name != "bucket")).alias("row"),
            xxhash64(owner_col).alias("owner"),
            (lit(True) if involving is None else involving).alias("wanted"),
        )
        # Every pair includes a ``wanted`` row and a row not from the majority owner, so either
        # set can serve as the probe side of the join. Each bucket uses the smaller one.
        join_input = join_sparse_summary(
            tagged, _shared_bucket_stats(tagged), "bucket"
        ).selectExpr(
            "bucket",
            "row",
            "wanted",
            "IF(n_wanted < n_others, wanted, owner IS DISTINCT FROM majority) AS seeks",
            f"ceil(least(n_wanted, n_others) / {rows_per_tile}) AS tiles_down",
            f"ceil(n_rows / {rows_per_tile}) AS tiles_across",
        )
        join_input = (
            _deduplicate_with_counts(join_input) if merge_copies else join_input
        )
        self._owner = owner_col
        self._placed, n_skewed_rows = materialize_with_sum(
            join_input, col("tiles_down") > 1
        )
        self.is_crowded = n_skewed_rows > 0

    def rows(self) -> DataFrame:
        """Return the materialized rows with their ``bucket``."""
        return self._placed.select("bucket", "row.*")

    def pairs(self, condition: Column) -> DataFrame:
        """Return matching pairs as ``bucket`` and structs ``a`` (the lower owner) and ``b``.

        ``condition`` must be a symmetric predicate on the two structs.
        """
        probes = _replicate_to_tiles(
            self._placed.filter("seeks"), "a", dealt="down", copied="across"
        )
        targets = _replicate_to_tiles(self._placed, "b", dealt="across", copied="down")
        is_ordered, owners_differ = (
            f"a.{self._owner} {op} b.{self._owner}" for op in ("<", "!=")
        )
        is_unique_pair = expr(
            f"(a_wanted OR b_wanted) AND IF(b_seeks, {is_ordered}, {owners_differ})"
        )
        return (
            probes.join(targets.hint("merge"), ["bucket", "down", "across"])
            .filter(is_unique_pair & condition)
            .selectExpr(
                "bucket", f"IF({is_ordered}, a, b) AS a", f"IF({is_ordered}, b, a) AS b"
            )
        )


def find_matching_pairs(
    rows: DataFrame, owner_col: str, condition: Column, **options
) -> DataFrame:
    """Find row pairs with the same ``bucket`` and different owners that satisfy ``condition``.

    See :class:`SharedBuckets` for the options and output schema.
    """
    return SharedBuckets(rows, owner_col, **options).pairs(condition)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each (``a``, ``b``) pair in both directions, as ``own`` and ``other``."""

    def make_directed_pair(own_col: str, other_col: str) -> Column:
        return struct(col(own_col).alias("own"), col(other_col).alias("other"))

    return pairs.select(
        inline(array(make_directed_pair("a", "b"), make_directed_pair("b", "a")))
    )


def _shared_bucket_stats(tagged: DataFrame) -> DataFrame:
    """Compute row counts and the majority owner, if any, for buckets that can produce a pair."""
    return (
        tagged.groupBy("bucket", "owner")
        .agg(count("*").alias("n"), count_if("wanted").alias("n_wanted"))
        .groupBy("bucket")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("n_wanted").alias("n_wanted"),
            F.max("n").alias("n_top"),
            max_by("owner", "n").alias("top"),
        )
        .filter("n_top < n_rows AND n_wanted > 0")
        .selectExpr(
            "bucket",
            "n_rows",
            "n_wanted",
            "IF(2 * n_top > n_rows, top, NULL) AS majority",
            "IF(2 * n_top > n_rows, n_rows - n_top, n_rows) AS n_others",
        )
    )


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    counted = aggregate_after_join(df, df.columns, count("*").alias("n"))
    return counted.withColumn("row", col("row").withField("copies", col("n"))).drop("n")


def _replicate_to_tiles(df: DataFrame, side: str, dealt: str, copied: str) -> DataFrame:
    """Salt one join side: hash rows along the ``dealt`` axis and replicate along ``copied``."""
    tiles = df.selectExpr(
        "bucket",
        f"pmod(xxhash64(row), tiles_{dealt}) AS {dealt}",
        f"explode(sequence(0, tiles_{copied} - 1)) AS {copied}",
        f"row AS {side}",
        f"wanted AS {side}_wanted",
        f"seeks AS {side}_seeks",
    )
    return spread(tiles, "bucket", "down", "across")
