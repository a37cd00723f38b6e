"""Tests for readers, writers and table storage. Malformed files and edge cases are synthetic."""

import csv
import json
import math
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.compare import assert_rows
from tunemart.sources.catalog import Catalog
from tunemart.sources.deliveries import (
    DeliveryError,
    read_artists,
    read_tracks,
    write_tracks,
)
from tunemart.sources.scratch import allocate_scratch_location
from tunemart.sources.store import read_table, write_table, write_table_once

SPARK_ERRORS = (PySparkException, Py4JJavaError)
TEXTS = [
    *(
        "None",
        "nan",
        "a & b <row> </row> ]]>",
        "&amp; &#65;",
        'say "hi", \\"twice\\"',
        '"',
        '""',
    ),
    *(
        "ends in \\",
        "#first",
        "one\n\n two",
        "è Ж 🔥",
        "007",
        "1e5",
        "<!-- x -->",
        "long " * 30_000 + "end",
    ),
]


def write_file(folder: Path, name: str, content: str) -> str:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(content, encoding="utf-8", newline="")
    return str(folder)


def test_tracks_json_round_trip_is_lossless(spark, awkward_dir, tmp_path):
    tracks = Catalog(spark, awkward_dir)["raw_tracks"]
    folder = write_tracks(tracks, str(tmp_path))
    assert_rows(read_tracks(spark, str(tmp_path)), tracks.collect())
    assert read_tracks(spark, folder).count() == tracks.count()
    with next(Path(folder).glob("*.json")).open(encoding="utf-8") as lines:
        assert {len(json.loads(line)) for line in lines} == {len(tracks.columns)}


def test_parses_measures_in_mixed_formats(spark, tmp_path):
    records = [
        {
            "year": 2020.0,
            "explicit": True,
            "streams@1month": 2**62 + 1,
            "bpm": "1.203,5",
        },
        {
            "year": "1999",
            "explicit": False,
            "streams@1month": math.nan,
            "bpm": 0.1 + 0.2,
        },
        {"year": "n/a", "explicit": None, "streams@1month": 1.5e3, "bpm": ""},
        {
            "year": "2020,0",
            "explicit": "1d",
            "streams@1month": "1.234,0",
            "bpm": "120f",
        },
        {"year": 1e12, "explicit": " 1 ", "streams@1month": "7.9", "bpm": -math.inf},
    ]
    tracks = read_tracks(
        spark, write_file(tmp_path, "a.json", json.dumps(records)), "array"
    )
    expected = [
        (2020, 1, 2**62 + 1, 1203.5),
        (1999, 0, None, 0.1 + 0.2),
        (None, None, 1500, None),
    ]
    expected += [(2020, None, 1234, None), (None, 1, 7, -math.inf)]
    assert (
        tracks.orderBy("ordinal")
        .select("year", "explicit", "streams_1month", "bpm")
        .collect()
        == expected
    )


def test_assigns_missing_ordinals_in_file_order(spark, tmp_path):
    for name, ids in (("2", "de"), ("1", "abc")):
        arrays_dir = write_file(
            tmp_path / "arrays",
            f"{name}.json",
            json.dumps([{"id": record_id} for record_id in ids]),
        )
        lines_dir = write_file(
            tmp_path / "lines",
            f"{name}.json",
            "\n".join(json.dumps({"id": record_id}) for record_id in ids),
        )
        rows = "".join(
            f"<row><index>0</index><name>{record_id}</name></row>" for record_id in ids
        )
        artists_dir = write_file(
            tmp_path / "xml", f"{name}.xml", f"<data>{rows}</data>"
        )
    expected = list(enumerate("abcde"))
    assert_rows(
        read_tracks(spark, arrays_dir, "array").select("ordinal", "id"), expected
    )
    assert_rows(read_tracks(spark, lines_dir).select("ordinal", "id"), expected)
    assert_rows(read_artists(spark, artists_dir).select("ordinal", "name"), expected)


@pytest.mark.parametrize("ordinals", [(None, 70, 5), (70, None, 5), (70, 5, None)])
def test_rejects_partially_populated_ordinals(spark, tmp_path, ordinals):
    lines = "\n".join(json.dumps({"ordinal": ordinal}) for ordinal in ordinals)
    rows = "".join(
        f"<row><ordinal>{n}</ordinal></row>" if n else "<row></row>" for n in ordinals
    )
    with pytest.raises(DeliveryError, match="2 of 3 records"):
        read_tracks(spark, write_file(tmp_path / "json", "a.json", lines))
    with pytest.raises(DeliveryError, match="2 of 3 records"):
        read_artists(
            spark, write_file(tmp_path / "xml", "a.xml", f"<data>{rows}</data>")
        )


def test_detects_json_layout_per_file(spark, tmp_path):
    def make_tracks(ids):
        return [
            {"id": track_id, "credits": [{"id": "not a track"}]} for track_id in ids
        ]

    files = {
        "1 lines.json": "\n" + "\n".join(map(json.dumps, make_tracks("ab"))),
        "2 [indented].json": "\N{BOM}" + json.dumps(make_tracks("cd"), indent=2),
        "3 100%.json": json.dumps(make_tracks("ef")),
        "4.json": json.dumps({"title": "feed", "tracks": make_tracks("gh")}),
        "5.json": json.dumps({"tracks": make_tracks("ij")}, indent=2),
        "6.json": json.dumps({"id": "k", "tags": ["x"]}),
        "7.json": json.dumps({"tracks": []}),
        "8.json": "",
    }
    for name, content in files.items():
        folder = write_file(tmp_path, name, content)
    assert_rows(
        read_tracks(spark, folder).select("ordinal", "id"), enumerate("abcdefghijk")
    )


def test_failed_write_preserves_existing_table(spark, tmp_path):
    location = str(tmp_path)
    write_table(spark.range(2), location)
    with pytest.raises(SPARK_ERRORS):
        write_table(
            spark.range(99).where(assert_true(col("id") < 98).isNull()), location
        )
    assert_rows(read_table(spark, location), [(0,), (1,)])
    write_table(read_table(spark, location).where("id > 0"), location)
    assert_rows(read_table(spark, location), [(1,)])


def test_write_table_once_is_idempotent_per_run(spark, tmp_path):
    def write_and_count(run_id, n):
        return write_table_once(
            spark, str(tmp_path), run_id, lambda: spark.range(n)
        ).count()

    assert [
        write_and_count("monday", 1),
        write_and_count("monday", 2),
        write_and_count("v-2", 3),
    ] == [1, 1, 3]
    with pytest.raises(ValueError, match="label"):
        write_and_count("../elsewhere", 4)


def test_scratch_locations_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert allocate_scratch_location(spark).startswith(checkpoint_dir)
    assert allocate_scratch_location(spark) != allocate_scratch_location(spark)


def test_measures_are_not_reparsed_downstream(spark, tmp_path, capsys):
    records = [
        {"bpm": 120.5, "year": 2020},
        {"bpm": "1,5", "year": "007"},
        {"year": 10**14},
    ]
    numbered_records = [
        {"ordinal": ordinal, **record} for ordinal, record in enumerate(records)
    ]
    tracks = read_tracks(
        spark, write_file(tmp_path, "a.json", json.dumps(numbered_records))
    )
    tracks.select("bpm", "year").explain()
    assert "regexp" not in capsys.readouterr().out
    assert_rows(tracks.select("bpm", "year"), [(120.5, 2020), (1.5, 7), (None, None)])
