"""Tests for rollups computed only from stored base cells, with exact distinct artist counts."""

from pathlib import Path

import pytest

from tests.compare import assert_rows
from tests.tables import make_records, write_catalog
from tunemart.cli import main
from tunemart.plans.cube.jobs import (
    store_cube_cells,
    total_cube_cells,
    total_year_spans,
)
from tunemart.sources.store import read_table

# Keys around zero, around a bitmap bucket boundary, and at the bigint limits.
BOUNDARY_VALUES = [-(2**63), -32_768, -1, 0, 1, 32_768, 32_769, 2**63 - 1]
TABLES = {
    "dim_category": make_records(
        "category_id melody_cat lyrics_cat", (1, "soft", "love")
    ),
    "song_fact": make_records(
        "song_id date_id category_id explicit stream_1month duration",
        *((1, 20000101, 1, "no", 1, 10), (2, 20020101, 1, "yes", 2, 20)),
        *(
            (3, 20030101, 9, "no", 4, 40),
            (4, 20100000, 1, "no", 8, 80),
            (5, -1, 1, "no", 16, 160),
        ),
    ),
    "song_artist": make_records(
        "song_id artist_id",
        *((1, key) for key in BOUNDARY_VALUES),
        *((2, 1), (2, 1), (2, 5), (3, 5), (5, 6)),
    ),
}


@pytest.fixture(scope="module")
def cells(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("cube")
    for tables in (dict.fromkeys(TABLES, []), TABLES):
        store_cube_cells(
            spark, write_catalog(folder / "warehouse", tables), f"{folder}/cells"
        )
    for file in Path(folder, "warehouse").iterdir():
        file.write_text("made unreadable for the test")
    return f"{folder}/cells"


def test_year_spans_count_distinct_artists_across_years(spark, cells, tmp_path):
    spans = total_year_spans(spark, cells, str(tmp_path))
    all_melodies_df = spans.where("all_melodies").select(
        "span", "year", "songs", "streams", "artists"
    )
    to_date = [(2000, 1, 1, 8), (2002, 2, 3, 9), (2003, 3, 7, 9), (2010, 4, 15, 9)]
    three_years = [(2000, 1, 1, 8), (2002, 2, 3, 9), (2003, 2, 6, 2), (2010, 1, 8, 0)]
    expected = [("to_date", *x) for x in to_date] + [
        ("three_years", *x) for x in three_years
    ]
    assert_rows(all_melodies_df, expected)
    by_melody_df = spans.where(
        "NOT all_melodies AND span = 'three_years' AND year = 2003"
    )
    assert_rows(
        by_melody_df.select("melody_cat", "duration", "artists"),
        [("soft", 20, 2), (None, 40, 1)],
    )


def test_aggregates_cells_with_arbitrary_dimension_filters(spark, cells, tmp_path):
    def compute_totals(**filters):
        return total_cube_cells(spark, cells, str(tmp_path), **filters)

    assert_rows(compute_totals(), [(5, 31, 310, 10)])
    assert_rows(
        compute_totals(years=[None, 2003], melodies=["soft", None]), [(2, 20, 200, 2)]
    )
    assert_rows(compute_totals(topics=["war"]), [])
    cli_args = ["--by", "explicit", "--years", "2002", "2010"]
    main(["total-cube-cells", "--cells", cells, "--output", str(tmp_path), *cli_args])
    assert_rows(
        read_table(spark, str(tmp_path)), [("yes", 1, 2, 20, 2), ("no", 1, 8, 80, 0)]
    )
