"""Tests for GeoJSON export, verified with the standard JSON parser."""

import json

from tests.rows import Fix, Tables
from wayfold.storage.geojson import export_tracks_geojson


def test_exports_one_feature_per_line_split_at_antimeridian(spark, tmp_path):
    tables = Tables()
    mode = 'Vélo "à"\n\\ 地铁 100%s'
    positions = [
        (10, 179),
        (None, 5),
        (14, -177),
        (20, -180),
        (30, 180),
        (1e-9, 0),
        (1e-9, 0),
    ]
    tables.track(
        None,
        mode,
        [Fix(n, *position, seq=3000 * n) for n, position in enumerate(positions)],
    )
    tables.track("one located point", None, [Fix(0), Fix(1, lat=91)])
    tables.points(99, [Fix(0), Fix(1)])
    export_tracks_geojson(spark, tables.write(tmp_path), target=str(tmp_path / "map"))
    text = "".join(
        file.read_text("utf-8") for file in (tmp_path / "map").glob("part-*")
    )
    assert list(map(json.loads, text.splitlines())) == [
        {
            "type": "Feature",
            "properties": {
                "activity_id": 1,
                "user_id": None,
                "transportation_mode": mode,
                "start_date_time": "2024-01-01T12:00:00",
                "end_date_time": "2024-01-01T12:00:06",
            },
            "geometry": {
                "type": "MultiLineString",
                "coordinates": [
                    [[179, 10], [180, 11]],
                    [[-180, 11], [-177, 14], [-180, 20], [-180, 20]],
                    [[180, 20], [180, 30], [0, 1e-9], [0, 1e-9]],
                ],
            },
        }
    ]
