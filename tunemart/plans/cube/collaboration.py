"""Find the connected components of the artist collaboration graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tunemart.operators.components import connected_components
from tunemart.operators.joins import lookup
from tunemart.plans.star import with_artist
from tunemart.sources.catalog import Tables


def artist_collaboration_groups(warehouse: Tables) -> DataFrame:
    """Return each artist's group ID (the group's minimum ``artist_id``) and group size.

    An artist without collaborators forms a group of one. Edges connect each artist on a song only
    to that song's minimum ``artist_id``. This yields the same components as connecting all pairs,
    with just one edge per song-artist link.
    """
    links = with_artist(
        warehouse["song_artist"].select("song_id", "artist_id"), warehouse
    )
    anchors = links.groupBy("song_id").agg(F.min("artist_id").alias("anchor"))
    edges = lookup(links, anchors, "song_id", "drop")
    components = connected_components(edges, "artist_id", "anchor").toDF(
        "artist_id", "component"
    )
    groups = components.groupBy("component").agg(
        F.min("artist_id").alias("group_id"), count("*").alias("group_size")
    )
    artist_groups = lookup(components, groups, "component")
    return lookup(warehouse["dim_artist"], artist_groups, "artist_id").select(
        "artist_id",
        coalesce("group_id", "artist_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
