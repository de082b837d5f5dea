"""Exact medians of integer columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` per key, averaging the two middle values for an even count.

    The median is derived from a histogram, so a hot key sends only one row per distinct value
    to its task, and that task can spill to disk.
    """
    key_window = Window.partitionBy(*keys)
    running_window = key_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    count = col("count")
    running_count = col("up_to")
    midpoint = col("half")
    return (
        df.groupBy(*keys, value_col)
        .count()
        .withColumns(
            {
                "up_to": F.sum(count).over(running_window),
                "half": F.sum(count).over(key_window) / 2,
            }
        )
        .filter(midpoint.between(running_count - count, running_count))
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
