"""Pivot cells into wide panels with schemas inferred from the data."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.cells import CELL_FIELDS, CELL_TYPE, as_number, as_text
from panelspark.functions.constants import complex_literal, create_literal_df
from panelspark.grains import GRAINS, ROW_KEY
from panelspark.operators.columns import with_columns_no_pushdown
from panelspark.operators.reshape import (
    collect_column_rows,
    column_names,
    raise_duplicate_error,
)

MIXED = "mixed"
# Up to this many names, a linear search per row is cheaper than the extra job a join needs.
_MAX_LINEAR_SEARCH_NAMES = 32
_KEY_NAMES = (*ROW_KEY, "path")
_KIND_OF_TYPE = {
    "double": "num",
    "string": "text",
    "timestamp_ntz": "ts",
    "boolean": "flag",
}


@dataclass(frozen=True)
class PanelColumn:
    """The definition of one indicator's column in a panel.

    `kind` is the cell field shared by all its values, or `mixed`. `value_type` is the scalar type
    they can all be cast to. `name` differs from `indicator` only when necessary.
    """

    indicator: str
    name: str
    kind: str
    value_type: str

    def value(self, cell_sql: str) -> Column:
        """Extract the value of the cell given by the SQL expression `cell_sql`, as `value_type`."""
        if self.kind != MIXED:
            return F.expr(f"cast({cell_sql}.{self.kind} as {self.value_type})")
        return (
            as_number(F.expr(cell_sql))
            if self.value_type == "double"
            else as_text(F.expr(cell_sql))
        )

    @property
    def stored_kind(self) -> str:
        """The kind of cell that a value of `value_type` is read back as."""
        return _KIND_OF_TYPE[self.value_type]

    @property
    def is_exact(self) -> bool:
        """Whether every cell round-trips through the column without type coercion."""
        return self.kind == self.stored_kind


def cell_type_features() -> dict[str, Column]:
    """Return the type flags that `profile_indicators` needs for each non-null `cell`."""
    features = {f"is_{field}": F.isnotnull(f"cell.{field}") for field in CELL_FIELDS}
    return features | {"is_numeric": as_number(F.col("cell")).isNotNull()}


def profile_indicators(features_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Infer `kind` and `value_type` and compute `extra_aggs` per grain and indicator.

    `features_df` must have the `cell_type_features` columns. A mix of numbers and numeric text is
    inferred as `double`, and any other mix as `string`.
    """
    kinds = [F.when(F.every(f"is_{field}"), field) for field in CELL_FIELDS]
    value_type = (
        F.when(F.every("is_numeric"), "double")
        .when(F.every("is_ts"), "timestamp_ntz")
        .when(F.every("is_flag"), "boolean")
        .otherwise("string")
    )
    return features_df.groupBy("grain", "indicator").agg(
        F.coalesce(*kinds, F.lit(MIXED)).alias("kind"),
        value_type.alias("value_type"),
        *extra_aggs,
    )


def plan_columns(cells: DataFrame) -> dict[str, list[PanelColumn]]:
    """Infer the columns of each non-empty grain, sorted by indicator in code point order."""
    profiles = defaultdict(dict)
    profiles_df = profile_indicators(cells.withColumns(cell_type_features()))
    for row in collect_column_rows(profiles_df, len(GRAINS)):
        profiles[row.grain][row.indicator] = row
    return {
        grain: [
            PanelColumn(
                indicator,
                name,
                grain_profiles[indicator].kind,
                grain_profiles[indicator].value_type,
            )
            for indicator, name in column_names(
                sorted(grain_profiles), _KEY_NAMES
            ).items()
        ]
        for grain, grain_profiles in sorted(profiles.items())
    }


def pivot_cells(
    cells: DataFrame, keys: Sequence[str], columns: Sequence[PanelColumn]
) -> DataFrame:
    """Pivot one grain's cells into a panel with scalar columns, sorted by key.

    Sorting by key first lets the pivot and the ordering share one shuffle and one sort. For
    non-numeric values, `DataFrame.pivot` runs an aggregate per column on every row, which is very
    slow for hundreds of indicators. Each key's cells are collected into one array instead.
    """
    entries = F.col("entries")

    def pad_with_nulls(entry: Column, i: Column) -> Column:
        gap = entry["slot"] - F.coalesce(F.get(entries, i - 1)["slot"], F.lit(-1)) - 1
        padded = F.array_append(
            F.array_repeat(F.lit(None).cast(CELL_TYPE), gap), entry["cell"]
        )
        return F.when(gap >= 0, padded).otherwise(raise_duplicate_error())

    grouped_df = (
        _with_slots(cells, [column.indicator for column in columns])
        .select(*keys, "slot", "cell")
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("slot", "cell"))).alias("entries"))
        .sortWithinPartitions(*keys)
    )
    values = [column.value(f"get(row, {i})") for i, column in enumerate(columns)]
    return (
        with_columns_no_pushdown(
            grouped_df, row=F.flatten(F.transform(entries, pad_with_nulls))
        )
        .select(*keys, *values)
        .toDF(*keys, *[column.name for column in columns])
    )


def find_coerced_cells(cells: DataFrame, columns: Sequence[PanelColumn]) -> DataFrame:
    """Return the cells that their column coerces to another type, such as numbers stored as text."""
    coerced_columns = [column for column in columns if not column.is_exact]

    def is_coerced_to(kind: str) -> Column:
        indicators = [
            column.indicator for column in coerced_columns if column.stored_kind == kind
        ]
        return F.col("indicator").isin(indicators) & F.isnull(f"cell.{kind}")

    return cells.where(is_coerced_to("num") | is_coerced_to("text"))


def _with_slots(cells: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Filter cells to `indicators` and add each indicator's zero-based index as `slot`."""
    if len(indicators) > _MAX_LINEAR_SEARCH_NAMES:
        slot_rows = list(enumerate(indicators))
        slots_df = create_literal_df(
            cells.sparkSession, slot_rows, "slot int, indicator string"
        )
        return cells.join(F.broadcast(slots_df), "indicator")
    slot = (
        F.array_position(
            complex_literal(indicators, "array<string>"), F.col("indicator")
        )
        - 1
    )
    return cells.withColumn("slot", slot.cast("int")).where("slot >= 0")
