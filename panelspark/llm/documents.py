"""Document keys and helpers for joining per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.joins import Lookup, join_lookup


def doc_key() -> Column:
    """Build the `doc_key` column, a struct of the document's id and text hash.

    The key is never null, and it distinguishes texts with duplicate or null ids.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_key")


def join_on_doc_key(
    docs: DataFrame, results: DataFrame | Lookup, how: str
) -> DataFrame:
    """Join on `doc_key`, nesting each `docs` row in a `doc` struct to avoid column name collisions."""
    wrapped = docs.select(F.struct("*").alias("doc"), doc_key())
    return join_lookup(wrapped, results, ["doc_key"], ["doc_key"], how)


def repeated(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in `count_col`. Rows with a count of zero are dropped."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col(count_col).cast("int")))
    return df.withColumn(count_col, copies).drop(count_col)
