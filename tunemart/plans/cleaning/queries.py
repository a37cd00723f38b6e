"""Standalone cleaning queries over the raw tracks in a catalog directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.functions.text import TRACK_NULL_TOKENS
from tunemart.operators.rows import spread
from tunemart.sources.catalog import Catalog
from tunemart.sources.scratch import allocate_scratch_location
