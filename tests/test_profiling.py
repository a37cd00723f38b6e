"""Profiling tests on four synthetic tracks and three artists, with hand-computed results."""

import math
from datetime import datetime

import pytest

from tests.compare import assert_rows
from tests.tables import make_records, write_catalog
from tunemart.plans.profiling.jobs import (
    profile_artist_delivery,
    profile_track_delivery,
    profile_unknown_delivery,
)
from tunemart.schemas import RAW_ARTISTS, RAW_TRACKS

DEFAULT_VALUES = {"string": "x", "double": 1.0, "timestamp_ntz": datetime(2025, 1, 1)}

TRACKS = make_records(
    "id language year month explicit popularity streams_1month bpm pitch lyrics",
    ("a", "it", 2020, 1, 1, 10.0, 5, 60.0, 1.0, "Sole e luna, sempre"),
    ("a", "it", 2020, 13, 0, math.nan, 7, 90.0, 3.0, "sole LA luna sole sempre"),
    ("A", "en", None, 1, 0, 40.0, 12, 120.0, 2.0, "mare mare sempre"),
    ("b", "nan", 1999, 2, 0, math.nan, 1, 120.0, math.inf, "sole luna"),
)
ARTISTS = make_records(
    "gender region birth_date active_start description",
    ("M", " Lazio", "1990-02-01", "2010-01-01", "Rapper e cantante, rapper"),
    ("M", "Lazio", "1980-02-30", "2015-06-01", "cantante è RAPPER"),
    (" nan", "None", "2000-12-31", "2020", "none"),
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    def fill_defaults(rows, schema):
        defaults = {
            name: DEFAULT_VALUES.get(dtype, 1)
            for name, dtype in schema.items()
            if name != "ordinal"
        }
        return [defaults | row for row in rows]

    tracks = fill_defaults(TRACKS, RAW_TRACKS)
    artists = fill_defaults(ARTISTS, RAW_ARTISTS)
    tables = {"raw_tracks": tracks, "raw_artists": artists}
    tables["curation_rules"] = [{"kind": "stop_word", "subject": "la"}]
    return write_catalog(tmp_path_factory.mktemp("profiled"), tables)


def test_track_profile(spark, folder, tmp_path):
    table_metrics = {
        "rows": 4.0,
        "explicit": 1.0,
        "not_explicit": 3.0,
        "explicit_ratio": 1 / 3,
    }
    table_metrics |= {"duplicate_id_rows": 2.0, "duplicate_key_rows": 2.0}
    expected = [(metric, "all", value) for metric, value in table_metrics.items()]
    expected += [
        ("missing_count", "popularity", 2.0),
        ("missing_percent", "popularity", 50.0),
    ]
    expected += [("missing_count", "year", 1.0), ("missing_percent", "year", 25.0)]
    profile = profile_track_delivery(
        spark, f"{folder}/raw_tracks.parquet", str(tmp_path)
    )
    assert_rows(profile, expected)


def test_artist_profile(spark, folder, tmp_path):
    expected = [
        ("rows", "all", 3.0),
        ("mean_age", "all", 30.0),
        ("full_timeline", "all", 1.0),
    ]
    expected += [("gender", "M", 2.0), ("gender", None, 1.0), ("region", "Lazio", 2.0)]
    expected += [
        (column, "x", 3.0) for column in ("country", "nationality", "birth_place")
    ]
    for column in ("gender", "region", "description"):
        expected += [("missing_count", column, 1.0), ("missing_percent", column, 33.33)]
    profile = profile_artist_delivery(
        spark, f"{folder}/raw_artists.parquet", str(tmp_path)
    )
    assert_rows(profile.where("value > 0"), expected)


def test_field_profile_of_files_with_unknown_schema(spark, tmp_path):
    (tmp_path / "in").mkdir()
    files = [
        '{"a": ":[", "A": null}',
        '[{"a": 1.5}, {"a": "7"}, {"a": [1]}, {}]',
        '{"rows": []}',
    ]
    for index, content in enumerate(files):
        (tmp_path / "in" / str(index)).write_text(content)
    expected = [("lines", "a", 0, 0, 0, 1, 0), ("lines", "A", 0, 1, 0, 0, 0)]
    expected += [("array", "a", 1, 0, 1, 1, 1), ("array", "A", 4, 0, 0, 0, 0)]
    assert_rows(
        profile_unknown_delivery(spark, f"{tmp_path}/in", str(tmp_path)), expected
    )
