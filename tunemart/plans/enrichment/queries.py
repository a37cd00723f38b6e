"""Enrichment queries over the raw artists and lookup tables in a catalog directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tunemart.schemas import PLACE_LEVELS
from tunemart.sources.catalog import Catalog
from tunemart.sources.scratch import SCRATCH_RUN, allocate_scratch_location

_INFERRED_COLUMNS = ("active_start", "is_group", "nationality")
