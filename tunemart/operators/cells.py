"""Aggregate rows into cube cells, and compare cells with their peers.

A *level* is a grouping set of attributes. ``rolled_up`` is the grouping id of a cell's level, which
distinguishes a total from a null member. It has one bit per attribute, set if the attribute is
rolled up; the last attribute is the least significant bit.

The comparisons use window functions, so they are intended for aggregated cells, whose count is
bounded by the dimensions, rather than for fact rows.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bit_count,
    bit_get,
    col,
    collect_set,
    equal_null,
    explode,
    first,
    isnotnull,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from tunemart.functions.columns import alias_columns, sum_aggregates

Level = tuple[str, ...]

# A task buffers its rows once per sort. Partitions are sized to keep that total within this limit.
MAX_SORTED_ROWS = 2_000_000


def hierarchy_levels(path: Sequence[str]) -> list[Level]:
    """Return every level of a hierarchy from the top down, excluding the grand total."""
    return [tuple(path[:depth]) for depth in range(1, len(path) + 1)]


def cube_levels(attributes: Sequence[str]) -> list[Level]:
    """Return every combination of the attributes, starting with the grand total."""
    sizes = range(len(attributes) + 1)
    return [level for size in sizes for level in combinations(attributes, size)]


def rolled_up() -> Column:
    """Return the ``rolled_up`` column, for use in ``agg`` after a cube, rollup or grouping sets."""
    return F.grouping_id().cast("int").alias("rolled_up")


def hierarchy_depth(path: Sequence[str]) -> Column:
    """Return the number of hierarchy attributes that a cell is grouped by."""
    return (len(path) - bit_count("rolled_up")).alias("depth")


def aggregate_distinct_per_cell(
    links: DataFrame,
    levels: Sequence[Level],
    entities: Sequence[Sequence[str]],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Aggregate many-to-many links, counting each entity once per cell.

    The longest level must contain all the attributes. Each entity is given as its key followed by
    its measures. ``aggregates`` are counts and sums of those columns, evaluated over one row per
    entity and cell, in which the other entities' columns are null.

    Links are not replicated to every level, which would multiply the shuffle size. They are
    deduplicated to one row per entity and finest-grain cell, so even the most skewed entity has no
    more rows than the result. Sorting those rows identifies the levels at which each is the
    entity's first row in a cell, and only partial aggregates are then exploded to those levels. The
    links are counted up front so that larger inputs get more tasks rather than larger sorts.
    """
    attributes = max(levels, key=len)
    grouping_sets = [[*entity, *attributes] for entity in entities]
    rows = links.groupingSets(grouping_sets, *chain(*entities), *attributes).agg(
        lit(0).alias("_at_0")
    )
    keys = [key for key, *_ in entities]
    if level_groups := _group_nested_levels(
        level for level in levels if level != attributes
    ):
        n_sorted_rows = links.count() * len(entities) * len(level_groups)
        parallelism = links.sparkSession.sparkContext.defaultParallelism
        rows = rows.repartition(
            max(parallelism, -(-n_sorted_rows // MAX_SORTED_ROWS)), *keys
        )
    entity_window = Window.partitionBy(*keys)
    for group in level_groups:
        window = entity_window.orderBy(*dict.fromkeys(chain(*group, attributes[:1])))
        rows = rows.select(
            "*", *(_mark_first_in_cell(level, attributes, window) for level in group)
        )

    marker_cols = [f"_at_{_grouping_id(level, attributes)}" for level in levels]
    member_cols = [
        when(
            bit_get("rolled_up", lit(len(attributes) - position)) == 0, col(name)
        ).alias(name)
        for position, name in enumerate(attributes, start=1)
    ]
    return (
        rows.groupBy(*marker_cols, *attributes)
        .agg(*alias_columns(aggregates))
        .withColumn("rolled_up", explode(array(marker_cols)))
        .where(isnotnull("rolled_up"))
        .groupBy("rolled_up", *member_cols)
        .agg(*sum_aggregates(aggregates))
    )


def _grouping_id(level: Level, attributes: Level) -> int:
    return sum(
        2**bit for bit, name in enumerate(reversed(attributes)) if name not in level
    )


def _mark_first_in_cell(level: Level, attributes: Level, window: WindowSpec) -> Column:
    """Return the level's grouping id on an entity's first row in each cell, and null otherwise."""
    grouping_id = _grouping_id(level, attributes)
    cell = struct(*level)
    return when(~equal_null(cell, lag(cell).over(window)), grouping_id).alias(
        f"_at_{grouping_id}"
    )


def _group_nested_levels(levels: Iterable[Level]) -> list[list[Level]]:
    """Group levels so that each is a superset of the previous one and a group needs only one sort."""
    groups: list[list[Level]] = []
    for level in sorted(levels, key=len):
        if group := next(
            (group for group in groups if set(group[-1]) < set(level)), None
        ):
            group.append(level)
        else:
            groups.append([level])
    return groups


def peer_total(value: str, partition_by: Sequence[str]) -> Column:
    """Return the sum over all cells with the same ``partition_by`` values."""
    return F.sum(value).over(Window.partitionBy(*partition_by))


def peer_mean(value: str, partition_by: Sequence[str]) -> Column:
    """Return the mean over all cells with the same ``partition_by`` values, ignoring missing cells."""
    return avg(value).over(Window.partitionBy(*partition_by))


def running_total(value: str, partition_by: Sequence[str], order: str) -> Column:
    """Return the partition's cumulative sum by ``order``, nulls first, including the current cell."""
    return F.sum(value).over(Window.partitionBy(*partition_by).orderBy(order))


def with_previous_period(
    cells: DataFrame,
    period: str,
    partition_by: Sequence[str],
    value: str,
    name: str,
    skip_gaps: bool,
) -> DataFrame:
    """Add column ``name`` with the previous period's ``value`` in the same partition, or null.

    With ``skip_gaps``, the periods are those present in any cell, with null ordered first.
    Otherwise the previous period is ``period - 1``. In both cases a member with no cell in the
    previous period gets null, rather than the older value that a plain ``lag`` would return.
    """
    period_index = col(period)
    if skip_gaps:
        periods = cells.agg(sort_array(collect_set(struct(period)))).scalar()
        period_index = array_position(periods, struct(period))
    previous_window = (
        Window.partitionBy(*partition_by).orderBy("_step").rangeBetween(-1, -1)
    )
    previous_value = when(isnotnull("_step"), first(value).over(previous_window))
    return (
        cells.withColumn("_step", period_index)
        .withColumn(name, previous_value)
        .drop("_step")
    )
