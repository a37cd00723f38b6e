"""Streaming jobs. ``arrivals`` is the Parquet input folder; each job needs its own ``output``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnan,
    isnull,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from tunemart.functions.columns import any_of, alias_columns
from tunemart.functions.text import TRACK_NULL_TOKENS, is_empty
from tunemart.operators.dispersion import moment_aggregates, with_stddev_bounds
from tunemart.operators.joins import semi_join, lookup
from tunemart.plans.cleaning.duplicates import track_identity
from tunemart.plans.labelling.melody import MelodyModel
from tunemart.plans.star import (
    UNKNOWN_PLACE,
    get_links_by_role,
    with_artist,
    with_place,
    with_song,
)
from tunemart.plans.warehouse.merging import recency_order, normalize_source_id
from tunemart.schemas import (
    AUDIO_FEATURES,
    RAW_TRACKS,
    TRACK_KEY,
    WAREHOUSE,
    columns_of_type,
)
from tunemart.sources.catalog import Catalog, Tables
from tunemart.sources.store import read_table, write_table_once
from tunemart.streaming.changelog import ChangelogTable
from tunemart.streaming.runs import (
    FILES_PER_BATCH,
    append_to_table,
    read_parquet_stream,
    upsert_into_table,
)

PLAY_TOTALS_SCHEMA = {
    "id_artist": "string",
    **columns_of_type("bigint", "n_tracks", "total_streams", "top_streams"),
}


def follow_tracks(
    spark: SparkSession,
    arrivals: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate tracks, keeping the lowest ordinal and counting input rows as ``deliveries``."""
    dedup_keys = track_identity()
    first_record = min_by(struct("ordinal", *TRACK_KEY, "streams_1month"), "ordinal")
    tracks_df = (
        read_parquet_stream(spark, arrivals, RAW_TRACKS, files_per_batch)
        .groupBy(alias_columns(dedup_keys))
        .agg(first_record.alias("first"), count("*").alias("deliveries"))
        .select(*dedup_keys, "first.*", "deliveries")
    )
    return (
        upsert_into_table(tracks_df, list(dedup_keys), output, "tracks")
        .read()
        .drop(*dedup_keys)
    )


def follow_delivery_quality(
    spark: SparkSession,
    arrivals: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count rows per export day, and those missing an id, lyrics, year, streams or audio."""
    missing_checks = {
        "no_id": is_empty("id", TRACK_NULL_TOKENS),
        "no_lyrics": is_empty("lyrics", TRACK_NULL_TOKENS),
        "no_year": isnull("year"),
        "no_streams": isnull("streams_1month"),
        "no_audio": any_of(isnull(name) | isnan(name) for name in AUDIO_FEATURES),
    }
    daily_counts_df = (
        read_parquet_stream(spark, arrivals, RAW_TRACKS, files_per_batch)
        .groupBy(to_date("exported_at").alias("export_day"))
        .agg(
            count("*").alias("n_rows"),
            *(
                count_if(is_missing).alias(name)
                for name, is_missing in missing_checks.items()
            ),
        )
    )
    return upsert_into_table(
        daily_counts_df, ["export_day"], output, "delivery_quality"
    ).read()


def follow_play_totals(
    spark: SparkSession,
    arrivals: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = 16,
) -> DataFrame:
    """Sum play counts per artist, using only the latest count for each track.

    State is keyed by track rather than by artist, so prolific artists do not cause skew. Tracks are
    hashed into ``buckets``, each with its own per-artist subtotals. A micro-batch reads only the
    buckets of its tracks and artists. Use more buckets for a larger catalogue, and do not change
    the bucket count between runs.
    """
    keys = ["id_artist", "id"]
    artist_bucketing = {"buckets": buckets, "bucket_by": ["id_artist"]}
    subtotal_schema = {"part": "bigint", **PLAY_TOTALS_SCHEMA}
    subtotal_keys = ["part", "id_artist"]
    subtotals = ChangelogTable(
        spark,
        f"{output}/play_subtotals",
        subtotal_schema,
        subtotal_keys,
        **artist_bucketing,
    )
    totals = ChangelogTable(
        spark,
        f"{output}/play_totals",
        PLAY_TOTALS_SCHEMA,
        ["id_artist"],
        **artist_bucketing,
    )

    def update_totals(play_counts: ChangelogTable, changes_df: DataFrame) -> None:
        tracks_df = play_counts.read(matching=changes_df).withColumn(
            "part", play_counts.bucket()
        )
        changed_keys_df = changes_df.select(
            play_counts.bucket().alias("part"), "id_artist"
        ).distinct()
        grouped_tracks = semi_join(tracks_df, changed_keys_df, subtotal_keys).groupBy(
            subtotal_keys
        )
        changes_df = subtotals.upsert(
            grouped_tracks.agg(count("*"), F.sum("streams"), F.max("streams")).toDF(
                *subtotal_schema
            )
        )
        artist_subtotals_df = semi_join(
            subtotals.read(matching=changes_df), changes_df, "id_artist"
        )
        aggregates = F.sum("n_tracks"), F.sum("total_streams"), F.max("top_streams")
        totals.upsert(
            artist_subtotals_df.groupBy("id_artist")
            .agg(*aggregates)
            .toDF(*PLAY_TOTALS_SCHEMA)
        )

    latest_counts_df = (
        read_parquet_stream(spark, arrivals, RAW_TRACKS, files_per_batch)
        .withColumns({name: normalize_source_id(name) for name in keys})
        .dropna(subset=[*keys, "streams_1month"])
        .groupBy(keys)
        .agg(max_by("streams_1month", recency_order()).alias("streams"))
    )
    upsert_into_table(
        latest_counts_df,
        keys,
        output,
        "play_counts",
        after_batch=update_totals,
        buckets=buckets,
    )
    return totals.read()


def follow_trend_alerts(
    spark: SparkSession,
    arrivals: str,
    warehouse: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Alert on tracks whose streams are over one standard deviation from their artist's mean.

    Baselines are computed from the warehouse and persisted on the first run, so restarts reuse them.
    """
    baselines_df = write_table_once(
        spark,
        f"{output}/baselines",
        "first-run",
        lambda: _compute_artist_baselines(Catalog(spark, warehouse)),
    )
    tracks_df = read_parquet_stream(spark, arrivals, RAW_TRACKS, files_per_batch)
    streams, lower_bound, upper_bound = map(
        col, ("streams_1month", "usual_low", "usual_high")
    )
    alert = when(streams > upper_bound, "trending").otherwise("flopping").alias("alert")
    alerts_df = (
        lookup(tracks_df, baselines_df, "id_artist", "drop")
        .where(~streams.between(lower_bound, upper_bound))
        .select(
            "ordinal",
            "id_artist",
            streams,
            alert,
            "baseline_mean",
            "baseline_deviation",
        )
    )
    return append_to_table(alerts_df, output, "alerts")


def follow_region_totals(
    spark: SparkSession,
    arrivals: str,
    warehouse: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Total songs and streams per current region as links arrive, deduplicating songs per region.

    One stream enriches links with their region and a second aggregates them. Spark handles skewed
    join keys only in stateless streams, so the joins must run separately from the stateful steps.
    """
    catalog = Catalog(spark, warehouse)
    region_keys = ["country", "region"]
    links_df = read_parquet_stream(
        spark, arrivals, WAREHOUSE["song_artist"], files_per_batch
    )
    enriched_df = with_place(
        with_song(links_df, catalog, "stream_1month"),
        catalog,
        "current",
        *region_keys,
        absent=UNKNOWN_PLACE,
    )
    staged_df = append_to_table(
        enriched_df.select(*region_keys, "song_id", "stream_1month"),
        output,
        "placed_links",
    )
    totals_df = (
        spark.readStream.schema(staged_df.schema)
        .parquet(f"{output}/placed_links")
        .dropDuplicates([*region_keys, "song_id"])
        .groupBy(region_keys)
        .agg(count("*").alias("songs"), F.sum("stream_1month").alias("streams"))
    )
    return upsert_into_table(totals_df, region_keys, output, "region_totals").read()


def follow_melody_scores(
    spark: SparkSession,
    arrivals: str,
    model: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Assign tracks to a saved melody model's clusters, using its fitted medians and scaling."""
    tracks_df = read_parquet_stream(spark, arrivals, RAW_TRACKS, files_per_batch)
    scored_df = MelodyModel.from_table(read_table(spark, model)).assign(tracks_df)
    return append_to_table(
        scored_df.select("ordinal", "cluster", "distance", "n_filled"),
        output,
        "melody_scores",
    )


def _compute_artist_baselines(warehouse: Tables) -> DataFrame:
    """Compute stream count baselines per source artist id with at least two distinct primary songs."""
    credits_df = with_artist(
        get_links_by_role(warehouse), warehouse, col("id_author").alias("id_artist")
    )
    artist_stats_df = (
        with_song(
            credits_df.select("id_artist", "song_id").distinct(),
            warehouse,
            "stream_1month",
        )
        .groupBy("id_artist")
        .agg(*moment_aggregates("stream_1month"))
        .where(col("n") >= 2)
    )
    return with_stddev_bounds(artist_stats_df).select(
        "id_artist",
        col("mean").alias("baseline_mean"),
        col("sample_deviation").alias("baseline_deviation"),
        "usual_low",
        "usual_high",
    )
