"""Input fields that are not declared in any schema.

They are carried in a single passthrough column, so their names, types and count cannot affect a
job, and are expanded back into fields when rows are written as JSON or XML. For JSON the column
maps each field name to a variant; for XML it holds the raw markup. It is null for records with no
undeclared fields, and is written to Parquet tables unchanged.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, struct

UNDECLARED = "undeclared_fields"


def build_struct(column_names: Iterable[str]) -> Column:
    """Build a struct of columns, quoting names so they may contain dots or any other character."""
    return struct(
        [col("`{}`".format(name.replace("`", "``"))) for name in column_names]
    )
