"""Point-level reconciliation of stored tracks against their raw source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    isnull,
    lit,
    posexplode,
    sha2,
    struct,
    when,
)

from wayfold.ingest.building import INTERVAL, MAX_POINTS, is_loadable, read_tracks
from wayfold.operators.hot_keys import join_summary
from wayfold.sources.delivery import FILE, Delivery, PackedDelivery
from wayfold.sources.scratch import materialize
from wayfold.sources.tables import read_activities, read_points

RECONCILIATION_STATUSES = ("same", "changed", "missing", "extra")

_COMPARED_COLUMNS = ["date_time", "lat", "lon", "altitude"]
_PAIR_KEYS = ["version", "activity_id"]


class Reconciliation:
    """Compares a delivery's loadable files with stored activities, matched on user, start and end.

    A user's files with identical points are deduplicated into one track version and compared once.
    Points are joined on version, activity and ``seq``, so even a huge activity does not cause skew.
    """

    def __init__(
        self,
        delivery: Delivery,
        activities: DataFrame,
        points: DataFrame,
        max_points: int = MAX_POINTS,
    ):
        self._files = read_tracks(delivery.track_pieces, max_points).files.filter(
            is_loadable()
        )
        intervals = activities.select(*INTERVAL, "activity_id")
        content_hash = sha2(concat("user_id", col("points").cast("string")), 256)
        matched = join_summary(
            self._files, intervals.select(*INTERVAL).distinct(), INTERVAL
        )
        matched = materialize(matched.withColumn("version", content_hash))
        self._versions = matched.select(*FILE, "version")

        unique_tracks = matched.select(*INTERVAL, "version", "points").dropDuplicates(
            ["version"]
        )
        pairs = join_summary(intervals, unique_tracks, INTERVAL)
        delivered = pairs.select(
            *_PAIR_KEYS, posexplode("points").alias("seq", "point")
        ).select(
            *_PAIR_KEYS,
            "seq",
            struct(*(f"point.{name}" for name in _COMPARED_COLUMNS)).alias("delivered"),
        )
        stored = join_summary(points, pairs.select(*_PAIR_KEYS), "activity_id").select(
            *_PAIR_KEYS, "seq", struct(*_COMPARED_COLUMNS).alias("stored")
        )
        finding = (
            when(isnull("stored"), "missing")
            .when(isnull("delivered"), "extra")
            # Struct equality is null-safe at the field level.
            .when(col("delivered") == col("stored"), "same")
            .otherwise("changed")
        )
        compared = delivered.join(stored, [*_PAIR_KEYS, "seq"], "full")
        self._compared = compared.withColumn("finding", finding)

    def differences(self) -> DataFrame:
        """Return points that differ between a file and a matching activity, with the ``finding``.

        ``delivered`` and ``stored`` hold each side's values, or null if that side lacks the point.
        """
        mismatches = self._compared.filter(col("finding") != "same").join(
            self._versions, "version"
        )
        return mismatches.select(
            *FILE, "activity_id", "seq", "finding", "delivered", "stored"
        )

    def summary(self) -> DataFrame:
        """Return counts per finding and a ``status`` for each file and matching activity.

        The status is 'same' or 'differs', with the first mismatch at ``first_bad_seq``. An unmatched
        file is 'not_stored': it has a null ``activity_id``, and all its points count as missing.
        """
        finding = col("finding")
        counts = self._compared.groupBy(*_PAIR_KEYS).agg(
            *(
                count_if(finding == name).alias(f"n_{name}")
                for name in RECONCILIATION_STATUSES
            ),
            F.min(when(finding != "same", col("seq"))).alias("first_bad_seq"),
        )
        status = when(isnull("first_bad_seq"), "same").otherwise("differs")
        matched = join_summary(self._versions, counts, "version").withColumn(
            "status", status
        )
        unmatched = self._files.join(self._versions, FILE, "left_anti").select(
            *FILE,
            lit("not_stored").alias("status"),
            col("n_data_lines").alias("n_missing"),
            lit(0).alias("first_bad_seq"),
        )
        count_cols = [f"n_{name}" for name in RECONCILIATION_STATUSES]
        report = matched.unionByName(unmatched, allowMissingColumns=True).fillna(
            0, count_cols
        )
        return report.select(
            *FILE, "activity_id", "status", *count_cols, "first_bad_seq"
        )


def reconcile_delivery(
    spark: SparkSession, data_dir: str, *, max_points: int = MAX_POINTS
) -> DataFrame:
    """Check the stored tracks against a packed delivery for missing, extra or changed points.

    Points are matched on ``seq`` and compared by timestamp, position and altitude.
    """
    stored_tables = read_activities(spark, data_dir), read_points(spark, data_dir)
    return Reconciliation(
        PackedDelivery(spark, data_dir), *stored_tables, max_points
    ).summary()
