"""Tests for the year-partitioned warehouse: pruning, incremental writes and failure recovery."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.compare import assert_rows
from tests.tables import make_records, settings, write_catalog
from tunemart.plans.cube.attributes import Exclude, described_songs, get_song_links
from tunemart.plans.cube.bridge import artist_bridge_cube
from tunemart.plans.cube.measures import cube_measures
from tunemart.plans.warehouse.appending import append_delivery
from tunemart.plans.warehouse.queries import RAW_LABELS
from tunemart.plans.warehouse.yearly import (
    date_undated_songs,
    count_links_per_song,
    store_by_year,
)
from tunemart.sources import yearly
from tunemart.sources.catalog import Catalog
from tunemart.sources.yearly import YEAR, YEARLY_TABLES

TABLES = {
    "dim_artist": make_records(
        "artist_id id_author name", (1, "A", "Anna"), (2, "B", "Bruno")
    ),
    "dim_album": make_records("album_id id_album", (1, "-1")),
    "dim_category": make_records("category_id", (1,)),
    "song_fact": make_records(
        "song_id track_id date_id stream_1month",
        *((1, "old", 19990101, 1), (2, "known", 20200000, 2), (3, " late ", -1, 3)),
        *((4, "LATE", -1, 4), (5, "never", -1, 5), (6, "late", 20050505, 6)),
    ),
    # The link for song 7 is orphaned: it has no song_fact row.
    "song_artist": make_records(
        "song_id artist_id artist_role",
        *((1, 1, "Primary"), (2, 1, "Primary"), (3, 2, "Primary"), (3, 2, "Primary")),
        *((5, 1, "Featured"), (7, 2, "Featured")),
    ),
    "raw_artists": [],
}


@pytest.fixture
def flat(spark, make, tmp_path):
    catalog = Catalog(spark, tmp_path / "flat")
    catalog.write({name: make.table(name, rows) for name, rows in TABLES.items()})
    return catalog


@pytest.fixture
def warehouse(spark, flat, tmp_path):
    folder = f"{tmp_path}/Anna's songs"
    store_by_year(spark, flat.folder, folder, buckets=2)
    return Catalog(spark, folder)


def write_delivery(tmp_path, columns, *rows):
    folder = write_catalog(
        tmp_path / "in", {"raw_tracks": make_records(columns, *rows)}
    )
    return f"{folder}/raw_tracks.parquet"


def list_partition_files(warehouse):
    return set(Path(warehouse.folder).glob("by_year/song_*/*/*/*.parquet"))


def get_written_partitions(warehouse, files_before):
    assert files_before <= list_partition_files(warehouse)
    partition_dirs = {
        file.parts[-4:-1:2] for file in list_partition_files(warehouse) - files_before
    }
    return {
        (table, int(year[-4:]) if year[-1].isdigit() else None)
        for table, year in partition_dirs
    }


def interrupt_before_index_write(monkeypatch, job):
    def raise_interrupt(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(yearly, "write_table", raise_interrupt)
        job()


def test_date_backfill_moves_songs_and_links_to_new_partition(
    spark, warehouse, tmp_path, monkeypatch
):
    tracks_path = write_delivery(
        tmp_path,
        "id year month day exported_at",
        ("Late", 2020, 2, 29, datetime(2025, 2, 1)),
        ("late", 2019, 1, 1, datetime(2025, 1, 1)),
        ("late", 2021, 2, 29, datetime(2025, 3, 1)),
        ("never", 1899, 1, 1, None),
        ("old", 2001, 1, 1, None),
    )
    expected_songs = [(1, 19990101, 1999, 1), (2, 20200000, 2020, 1)]
    expected_songs += [(5, -1, None, 1), (6, 20050505, 2005, 0)]
    interrupt_before_index_write(
        monkeypatch, lambda: date_undated_songs(spark, tracks_path, warehouse.folder)
    )
    assert_rows(
        count_links_per_song(warehouse.yearly),
        [*expected_songs, (3, -1, None, 2), (4, -1, None, 0)],
    )

    expected_songs += [(3, 20200229, 2020, 2), (4, 20200229, 2020, 0)]
    for expected_partitions in (
        {(name, year) for name in YEARLY_TABLES for year in (2020, None)},
        set(),
    ):
        files_before = list_partition_files(warehouse)
        date_undated_songs(spark, tracks_path, warehouse.folder)
        assert get_written_partitions(warehouse, files_before) == expected_partitions
        assert_rows(count_links_per_song(warehouse.yearly), expected_songs)
    assert_rows(
        warehouse["song_artist"], [link.values() for link in TABLES["song_artist"]]
    )


def test_append_writes_only_changed_partitions(
    spark, flat, warehouse, tmp_path, monkeypatch
):
    tracks_path = write_delivery(
        tmp_path,
        "id streams_1month year id_artist featured_artists",
        ("old", 1, None, None, None),
        ("known", 20, None, None, None),
        ("new", 7, 2024, "A", "Leo"),
    )

    def run_append(target):
        artists_path = flat.location("raw_artists")
        return append_delivery(
            spark, tracks_path, artists_path, target.folder, RAW_LABELS
        )

    files_before = list_partition_files(warehouse)
    interrupt_before_index_write(monkeypatch, lambda: run_append(warehouse))
    assert_rows(run_append(warehouse), run_append(flat).collect())
    songs_table, links_table = YEARLY_TABLES
    expected_partitions = {
        (songs_table, 2020),
        (songs_table, 2024),
        (links_table, 2024),
        (links_table, None),
    }
    assert get_written_partitions(warehouse, files_before) == expected_partitions
    for name in (*YEARLY_TABLES, "dim_artist"):
        assert_rows(warehouse[name], flat[name].collect())
    assert_rows(
        count_links_per_song(warehouse.yearly).where("song_id = 7"),
        [(7, 20240000, 2024, 3)],
    )


def test_year_filter_prunes_partitions_and_joins_without_shuffle(
    spark, flat, warehouse, capsys
):
    year_filter = {"year": Exclude(1999, 2005)}
    # Corrupt an excluded partition so that the scan fails unless it is pruned.
    for file in list_partition_files(warehouse):
        if file.parent.name == f"{YEAR}=1999":
            file.write_text("made unreadable for the test")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        get_song_links(
            warehouse, described_songs(warehouse, ["year"], year_filter), year_filter
        ).explain("formatted")
    plan = capsys.readouterr().out
    assert "Join" in plan and "Exchange" not in plan
    partition_filters = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert [YEAR in line for line in partition_filters] == [True, True]
    for build_cube, attribute in (
        (cube_measures, "year"),
        (artist_bridge_cube, "name"),
    ):
        assert_rows(
            build_cube(warehouse, [attribute], year_filter),
            build_cube(flat, [attribute], year_filter).collect(),
        )


def test_partitions_empty_warehouse_by_year_in_place(spark, tmp_path):
    folder = write_catalog(tmp_path, dict.fromkeys(TABLES, []))
    with pytest.raises(ValueError, match="by year first"):
        Catalog(spark, folder).yearly.read("song_fact")
    store_by_year(spark, folder, folder)
    assert count_links_per_song(Catalog(spark, folder).yearly).isEmpty()
