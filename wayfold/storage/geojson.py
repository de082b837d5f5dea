"""Export tracks as newline-delimited GeoJSON (RFC 7946) Features for mapping tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    element_at,
    format_string,
    lit,
    posexplode,
    signum,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    zeroifnull,
)

from wayfold.functions.geo import has_valid_coordinates
from wayfold.operators.tracks import assign_blocks, with_neighbours
from wayfold.sources.scratch import new_output_path
from wayfold.sources.tables import read_activities, read_points

_PROPERTY_TYPES = {
    "activity_id": "bigint",
    "user_id": "string",
    "transportation_mode": "string",
    "start_date_time": "timestamp_ntz",
    "end_date_time": "timestamp_ntz",
}
_FEATURE_TEMPLATE = '{"type":"Feature","properties":%s,"geometry":{"type":"MultiLineString","coordinates":[[%s]]}}'
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def build_track_features(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Build a ``feature`` for each activity that has at least two points with valid coordinates.

    Points stay in order, and a track is split into a new LineString at each antimeridian crossing.
    The JSON is assembled per block first, so for a very long track only the serialized blocks are
    combined in a single task.
    """
    segments = assign_blocks(
        with_neighbours(points.filter(has_valid_coordinates()), ["lat", "lon"])
    )
    geometries = (
        segments.withColumn("text", _geometry_fragment())
        .groupBy("activity_id", "block")
        .agg(_concat_text_ordered_by("seq"), count("*").alias("n_points"))
        .groupBy("activity_id")
        .agg(_concat_text_ordered_by("block"), F.sum("n_points").alias("n_points"))
        .filter(col("n_points") > 1)
    )
    feature = format_string(
        _FEATURE_TEMPLATE, to_json(struct(*_PROPERTY_TYPES), _JSON_OPTIONS), "text"
    )
    return geometries.join(activities, "activity_id").select(feature.alias("feature"))


def read_feature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per exported LineString: its properties, 1-based ``part_no`` and ``positions``."""
    property_fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _PROPERTY_TYPES.items()
    )
    geometry_fields = "coordinates: array<array<array<double>>>"
    reader = spark.read.schema(
        f"properties struct<{property_fields}>, geometry struct<{geometry_fields}>"
    )
    features = reader.options(**_JSON_OPTIONS).json(folder, mode="FAILFAST")
    lines = posexplode("geometry.coordinates").alias("part_no", "positions")
    return features.select("properties.*", lines).withColumn(
        "part_no", col("part_no") + 1
    )


def export_tracks_geojson(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write all tracks as GeoJSON to the new folder ``target`` and summarize each LineString read back."""
    target = target or new_output_path(spark, "geojson")
    features = build_track_features(
        read_activities(spark, data_dir), read_points(spark, data_dir)
    )
    features.write.text(target)
    endpoint_cols = (
        element_at("positions", position_index)[axis_index].alias(f"{endpoint}_{axis}")
        for endpoint, position_index in (("first", 1), ("last", -1))
        for axis_index, axis in enumerate(("lon", "lat"))
    )
    key_col, *property_cols = _PROPERTY_TYPES
    return read_feature_lines(spark, target).select(
        key_col,
        "part_no",
        *property_cols,
        size("positions").cast("long").alias("n_positions"),
        *endpoint_cols,
    )


def _geometry_fragment() -> Column:
    """Build the JSON fragment that extends a geometry from the previous point to the current one."""
    lat, lon, prev_lat, prev_lon = map(
        col, ("lat", "lon", "previous_lat", "previous_lon")
    )
    degrees_before = 180 - F.abs(prev_lon)
    degrees_after = 180 - F.abs(lon)
    crossing_lat = prev_lat + (lat - prev_lat) * zeroifnull(
        try_divide(degrees_before, degrees_before + degrees_after)
    )
    crossing_positions = (
        _position(edge_lon * signum(prev_lon), crossing_lat) for edge_lon in (180, -180)
    )
    antimeridian_split = format_string(",%s],[%s,", *crossing_positions)
    prefix = (
        when(prev_lon.isNull(), "")
        .when(F.abs(lon - prev_lon) > 180, antimeridian_split)
        .otherwise(",")
    )
    return concat(prefix, _position(lon, lat))


def _position(lon: Column, lat: Column) -> Column:
    return concat(lit("["), lon.cast("string"), lit(","), lat.cast("string"), lit("]"))


def _concat_text_ordered_by(order_col: str) -> Column:
    sorted_fragments = sort_array(collect_list(struct(order_col, "text")))
    return array_join(sorted_fragments["text"], "").alias("text")
