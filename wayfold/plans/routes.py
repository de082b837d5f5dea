"""Route similarity between trips, regardless of user or recording time."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright

from wayfold.functions.geo import TILE_BITS, cell_key, has_valid_coordinates, map_cell
from wayfold.operators.similarity import find_similar_sets
from wayfold.sources.tables import read_points

_CELLS_PER_DEGREE = 1000


def approx_similar_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_jaccard: Fraction = Fraction(3, 5),
    min_cells: int = 10,
) -> DataFrame:
    """Find pairs of activities that visit mostly the same grid cells (about 100 metres wide).

    Reported Jaccard similarities are exact, and identical routes are always found. For other
    pairs at the default threshold, the false negative rate is about 0.3%.
    """
    key = cell_key()
    cells = (
        read_points(spark, data_dir)
        .filter(col("activity_id").isNotNull() & has_valid_coordinates())
        .select(col("activity_id").alias("id"), *map_cell(_CELLS_PER_DEGREE))
        .select("id", shiftright(key, TILE_BITS).alias("shard"), key.alias("item"))
    )
    return find_similar_sets(cells, min_jaccard, min_cells).toDF(
        "activity_a", "activity_b", "jaccard"
    )
