"""Parse peer ranks exported as text (`15/200` for "15th of 200") or wrongly coerced to dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.cells import to_number_cell

# The name of the peer rank indicator in performance summaries.
PEER_RANK = "同类排名"

_OPERAND_PATTERN = r" *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) *"
_FRACTION_PATTERN = rf"^{_OPERAND_PATTERN}/{_OPERAND_PATTERN}\z"


def parse_text_ratio(text: Column) -> Column:
    """Parse `a/b` as a ratio, or return null if the format does not match or b is 0."""
    rank, n_peers = (
        F.regexp_extract(text, _FRACTION_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return F.try_divide(rank, n_peers)


def recover_ratio_from_date(timestamp: Column) -> Column:
    """Compute month / day / year for a rank that was coerced to a date.

    This recovers `3/2000` parsed as 1 March 2000. A rank such as `3/15` parsed as 15 March gives
    a ratio that is far too small, and the two cases cannot be distinguished from the cell alone.
    """
    return F.try_divide(F.month(timestamp) / F.day(timestamp), F.year(timestamp))


def parse_rank_ratio(cell: Column) -> Column:
    """Return the ratio of a rank cell, or null if it is invalid. No lower bound is enforced."""
    ratio = F.coalesce(
        parse_text_ratio(cell["text"]), recover_ratio_from_date(cell["ts"])
    )
    return F.when(ratio <= 1, ratio)


def normalize_rank_cell(cell: Column) -> Column:
    """Convert a rank cell to a numeric cell holding its ratio, or null if the rank is invalid."""
    return to_number_cell(parse_rank_ratio(cell))


def get_invalid_rank_reason(cell: Column) -> Column:
    """Return the reason code for a rank cell that `parse_rank_ratio` rejects."""
    text = cell["text"]
    return (
        F.when(text.isNull() & cell["ts"].isNull(), "rank_kind")
        .when(~text.rlike(_FRACTION_PATTERN), "rank_form")
        .when(text.isNotNull() & parse_text_ratio(text).isNull(), "rank_zero")
        .otherwise("rank_above_one")
    )
