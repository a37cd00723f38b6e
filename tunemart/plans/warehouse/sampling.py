"""Sample a warehouse while preserving referential integrity."""

from pyspark.sql import DataFrame

from tunemart.operators.constraints import PrimaryKey
from tunemart.operators.joins import semi_join, union_all
from tunemart.operators.rows import sample_percent
from tunemart.plans.warehouse.audit import FOREIGN_KEYS, PRIMARY_KEYS, table_names
from tunemart.sources.catalog import Tables
from tunemart.sources.scratch import materialize


def sample_warehouse(
    warehouse: Tables, percent: float, seed: int
) -> dict[str, DataFrame]:
    """Sample songs, keeping only their links and the dimension rows they reference.

    Sampling depends only on the song key and the seed, so all tables stay consistent when
    recomputed, and links can be filtered before the shuffle.
    """
    songs, links = (
        sample_percent(warehouse[name], "song_id", percent, seed)
        for name in ("song_fact", "song_artist")
    )
    sampled_tables = {
        "song_fact": songs,
        "song_artist": semi_join(links, songs, "song_id"),
    }
    for name in reversed(table_names(warehouse)):
        if name not in sampled_tables:
            key = PRIMARY_KEYS[name]
            referenced = warehouse[name].join(
                _get_referenced_keys(sampled_tables, key), key.column, "left_semi"
            )
            has_foreign_keys = any(fk.table == name for fk in FOREIGN_KEYS)
            sampled_tables[name] = (
                materialize(referenced) if has_foreign_keys else referenced
            )
    return sampled_tables


def _get_referenced_keys(sampled_tables: Tables, key: PrimaryKey) -> DataFrame:
    foreign_keys = (fk for fk in FOREIGN_KEYS if fk.parent == key)
    key_dfs = (
        sampled_tables[fk.table].select(fk.column).toDF(key.column)
        for fk in foreign_keys
    )
    return union_all(key_dfs).distinct()
