"""Melody and lyrics models trained on the raw tracks in a catalog directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.operators.rows import top_rows
from tunemart.sources.catalog import Catalog
