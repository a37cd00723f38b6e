"""Tests for building, loading, sampling and updating warehouses."""

import pytest

from tests.compare import assert_rows
from tests.tables import make_records
from tunemart.plans.warehouse import appending, queries
from tunemart.plans.warehouse.queries import RAW_LABELS
from tunemart.sources.catalog import Catalog


def test_interrupted_or_repeated_append_is_idempotent(
    spark, make, tmp_path, monkeypatch
):
    tables = {
        "dim_artist": make_records("artist_id id_author name", (1, "A", "Anna Maria")),
        "dim_album": make_records("album_id id_album", (2, "old"), (3, "old")),
        "dim_category": make_records("category_id melody_cat", (1, "single")),
        # Dangling foreign keys: album 6, artist 9 and song 2 are referenced but do not exist.
        "song_fact": make_records(
            "song_id track_id album_id category_id", (1, "K", 6, 1)
        ),
        "song_artist": make_records("song_id artist_id artist_role", (2, 9, "Primary")),
        "raw_artists": make_records("id_author name", ("B", "Bruno")),
        "raw_tracks": make_records(
            "id streams_1month id_album album_type id_artist featured_artists",
            ("k", 5, "ignored", None, "A", "Nobody"),
            ("x", 5, "new", "single", "B", "anna, Leo, Bruno, LEO"),
            ("y", 5, "old", "album", "unknown", None),
        ),
    }
    warehouse = Catalog(spark, tmp_path)
    write_table = appending.write_table
    warehouse.write({name: make.table(name, rows) for name, rows in tables.items()})

    def run_append():
        delivery_paths = map(warehouse.location, ("raw_tracks", "raw_artists"))
        appended_df = appending.append_delivery(
            spark, *delivery_paths, warehouse.folder, RAW_LABELS
        )
        return appended_df.select(
            "song_id", "album_id", "category_id", "artist_id", "artist_role"
        )

    def write_links_then_fail(*args):
        write_table(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(appending, "write_table", write_links_then_fail)
        run_append()
    links = [(2, "Primary"), (1, "Featured"), (10, "Featured"), (10, "Featured")]
    assert_rows(
        run_append(), [*((2, 7, 1, *link) for link in links), (3, 2, 2, None, None)]
    )
    snapshot = {name: warehouse[name].collect() for name in tables}
    assert len(snapshot["song_artist"]) == 5 and run_append().isEmpty()
    for name, rows in snapshot.items():
        assert_rows(warehouse[name], rows)
