"""Embed lists and lookup tables in a query plan as literals."""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def complex_literal(value: object, sql_type: str) -> Column:
    """Convert nested Python lists and dicts to a single array, map or struct expression.

    The optimizer constant-folds it into a literal. Building it from `lit` calls would take several
    JVM round trips per element.
    """
    return F.from_json(F.lit(json.dumps(value, default=date.isoformat)), sql_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame without the Python workers that `createDataFrame` requires."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row)) for row in rows]
    records_array = complex_literal(records, f"array<{row_type.simpleString()}>")
    return spark.range(1, numPartitions=1).select(F.inline(records_array))
