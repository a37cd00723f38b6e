"""Jobs that materialize the cube and query the stored base cuboid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tunemart.operators.constraints import PrimaryKey, enforce
from tunemart.plans.cube.finest import build_base_cuboid, roll_up_melody_spans, roll_up
from tunemart.plans.cube.measures import CUBE_ATTRIBUTES, cube_measures
from tunemart.sources.catalog import Catalog
from tunemart.sources.store import read_table, write_table

DIMENSION_KEYS = (
    PrimaryKey("song_fact", "song_id"),
    PrimaryKey("dim_category", "category_id"),
)


def process_cube(
    spark: SparkSession,
    warehouse: str,
    output: str,
    attributes: Sequence[str] = CUBE_ATTRIBUTES,
) -> DataFrame:
    """Overwrite the stored cube. Fails before writing if a dimension key is null or duplicated."""
    tables = Catalog(spark, warehouse)
    enforce(tables, DIMENSION_KEYS)
    return write_table(cube_measures(tables, attributes), output)


def store_cube_cells(
    spark: SparkSession,
    warehouse: str,
    cells: str,
    attributes: Sequence[str] = CUBE_ATTRIBUTES,
) -> DataFrame:
    """Overwrite the base cuboid at ``cells``, storing each cell's artists as bitmaps.

    Fails before writing if a dimension key is null or duplicated.
    """
    tables = Catalog(spark, warehouse)
    enforce(tables, DIMENSION_KEYS)
    return write_table(build_base_cuboid(tables, attributes), cells)


def total_year_spans(spark: SparkSession, cells: str, output: str) -> DataFrame:
    """Write cumulative and rolling three-year totals per melody, reading only the base cuboid."""
    return write_table(roll_up_melody_spans(read_table(spark, cells)), output)


def total_cube_cells(
    spark: SparkSession,
    cells: str,
    output: str,
    by: Sequence[str] = (),
    years: Sequence[int | None] = (),
    melodies: Sequence[str | None] = (),
    topics: Sequence[str | None] = (),
    explicit: Sequence[str | None] = (),
) -> DataFrame:
    """Write totals for the selected members, grouped by ``by``, reading only the base cuboid.

    An empty selection leaves that attribute unfiltered.
    """
    selections = zip(CUBE_ATTRIBUTES, (years, melodies, topics, explicit), strict=True)
    where = {attribute: list(members) for attribute, members in selections if members}
    return write_table(roll_up(read_table(spark, cells), by, where), output)
