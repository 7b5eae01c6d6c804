"""Skew-resistant joins using broadcasting and hot key salting."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from panelspark.operators.columns import all_not_null, exact_column, other_columns
from panelspark.session import get_task_count
from panelspark.workspace import materialize, materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.panelspark.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.panelspark.rowsPerTask"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
DEFAULT_ROWS_PER_TASK = 200_000
EXPLODING_JOIN_ROWS_PER_TASK = 256

# Maximum rows in the broadcast table of hot key salt counts. Each row holds two numbers.
HOT_KEY_BUCKETS = 1 << 20


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, materialized and sized once for reuse across joins."""

    table: DataFrame
    small: bool
    empty: bool = False

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Materialize `df` and check, in the same job, whether it can be broadcast."""
        table, (n_bytes,) = materialize_with_metrics(df, size_in_bytes(df))
        return cls.sized(table, n_bytes)

    @classmethod
    def of_stored(cls, table: DataFrame) -> Self:
        """Wrap an already materialized table and check whether it can be broadcast."""
        (n_bytes,) = table.agg(size_in_bytes(table)).first()
        return cls.sized(table, n_bytes or 0)

    @classmethod
    def sized(cls, table: DataFrame, n_bytes: int) -> Self:
        """Wrap a materialized table whose `size_in_bytes` is already known."""
        threshold = table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return cls(table, small=n_bytes < int(threshold), empty=n_bytes == 0)

    def select(self, *columns: str, **renames: str) -> Self:
        """Select columns, renaming with `new_name="old_name"`. The size check still holds."""
        aliases = [F.col(old).alias(new) for new, old in renames.items()]
        return replace(self, table=self.table.select(*columns, *aliases))

    def where(self, condition: Column) -> Self:
        """Filter rows. The table cannot grow, so the size check still holds."""
        return replace(self, table=self.table.where(condition))

    def summarized(self, key: str, *aggregates: Column) -> Self:
        """Aggregate to one row per key, which must be no larger than its input rows combined.

        The summary of a small table is also small, so it is neither materialized nor measured.
        """
        summary_df = self.table.groupBy(key).agg(*aggregates)
        return replace(self, table=summary_df) if self.small else self.of(summary_df)

    def hinted(self) -> DataFrame:
        """Return the table with a broadcast hint if small, otherwise a sort-merge join hint."""
        return self.table.hint("broadcast" if self.small else "merge")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | Lookup,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_task: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join that tolerates arbitrary key skew in `facts`.

    A small lookup is broadcast. Otherwise hot keys are salted with a hash of `spread_by`, and
    only the lookup rows for those keys are replicated. `spread_by` should distinguish rows
    within a key and be deterministic across task retries.
    """
    if isinstance(lookup, DataFrame):
        lookup = Lookup.of(lookup)
    keys = list(on)
    if lookup.empty and how.endswith("anti"):
        return facts.select(*map(exact_column, [*keys, *other_columns(facts, keys)]))
    if lookup.small:
        return facts.join(lookup.hinted(), keys, how)
    return _join_salted(facts, lookup.table, keys, spread_by, how, rows_per_task)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame | Lookup,
    on: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Run an inner join across many tasks, as keys frequent on both sides multiply the output."""
    rows_per_task = min(EXPLODING_JOIN_ROWS_PER_TASK, get_rows_per_task(left))
    return join_lookup(
        repartition_across_cores(left, *spread_by),
        right,
        on,
        spread_by,
        rows_per_task=rows_per_task,
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> DataFrame:
    """Materialize the keys too frequent for one task, each with its salt count as `_ways`."""
    n_salts = F.ceil(F.count("*") / (rows_per_task or get_rows_per_task(df)))
    return materialize(df.groupBy(*keys).agg(n_salts.alias("_ways")).where("_ways > 1"))


def get_rows_per_task(df: DataFrame) -> int:
    """Return the configured row count above which a key is considered hot."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def salt(spread_by: Sequence[Column | str], n_salts: Column) -> Column:
    """Hash `spread_by` to a salt in the range `[0, n_salts)`."""
    return F.pmod(F.xxhash64(*spread_by), n_salts)


def explode_salts(n_salts: Column) -> Column:
    """Generate one row for each possible `salt` value."""
    return F.explode(F.sequence(F.lit(0), n_salts - 1))


def repartition_across_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all cores before a compute-heavy step on a small input."""
    return df.repartition(get_task_count(df.sparkSession), *columns)


def repartition_salted(
    df: DataFrame, keys: Sequence[str], n_salts: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Repartition by key and salt, so that exploded rows can be aggregated within each task."""
    return df.repartition(
        get_task_count(df.sparkSession), *keys, salt(spread_by, n_salts)
    )


def size_in_bytes(df: DataFrame, among: Column | bool = True) -> Column:
    """Return an aggregate that estimates the uncompressed size of the rows matching `among`."""
    variable_width_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    lengths = [
        F.zeroifnull(F.octet_length(exact_column(field.name).cast("string")))
        for field in df.schema
        if isinstance(field.dataType, variable_width_types)
    ]
    fixed_bytes = F.lit(8 * (len(df.columns) + 1)).cast("long")
    return F.sum(F.when(F.lit(among), sum(lengths, fixed_bytes)))


def _join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str,
    rows_per_task: int | None,
) -> DataFrame:
    hot_keys_df = find_hot_keys(facts, keys, rows_per_task)
    schema = facts.schema.toNullable()
    bucket = F.xxhash64(*[F.col(key).try_cast(schema[key].dataType) for key in keys])
    salt_counts_df = hot_keys_df.select(bucket.alias("_slot"), "_ways")
    if hot_keys_df.count() > HOT_KEY_BUCKETS:
        # Keys in the same hash bucket all use the largest salt count in that bucket.
        bucket = F.pmod(bucket, F.lit(HOT_KEY_BUCKETS))
        salt_counts_df = materialize(
            hot_keys_df.groupBy(bucket.alias("_slot")).agg(
                F.max("_ways").alias("_ways")
            )
        )

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(salt_counts_df), bucket == F.col("_slot"), "left"
        )
        return joined_df.withColumn("_salt", salt_expr).drop("_slot", "_ways")

    n_salts = F.coalesce("_ways", F.lit(1))
    # The input partition ID is stable across retries and spreads even exact duplicate rows.
    salt_cols = [*spread_by, F.spark_partition_id()]
    # Null keys never match, so their rows can go to any task.
    salted_df = add_salt(
        facts,
        F.when(all_not_null(keys), salt(salt_cols, n_salts)).otherwise(
            F.xxhash64(*salt_cols)
        ),
    )
    replicated_df = add_salt(lookup, explode_salts(n_salts))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
