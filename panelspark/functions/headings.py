"""Parse tagged sheet headings, such as `holder_ratio [日期]2023-03-31 [单位]%`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The workbook escape sequence for a carriage return.
CARRIAGE_RETURN = "_x000D_"

# Matches a whole token and its leading space: a bracketed key, then a value starting like a date.
_DATE_TAG_PATTERN = r" \[[^ ][^\] ]*\]([0-9]{4}-[0-9]{2}-[0-9]{2}[^ ]*)"


def parse_heading(heading: Column) -> Column:
    """Return a struct of `indicator` and `obs_date`, or null if any date tag is invalid.

    `obs_date` comes from the last date tag and is null if there is none. All other tokens are
    joined with single spaces to form `indicator`.
    """
    unescaped = F.replace(heading, F.lit(CARRIAGE_RETURN), F.lit(" "))
    spaced = F.regexp_replace(F.concat(F.lit(" "), unescaped), r"(?U)\s+", " ")
    return _eval_once(spaced, _parse_tokens)


def _parse_tokens(spaced: Column) -> Column:
    def build_struct(dates: Column) -> Column:
        indicator = F.trim(F.regexp_replace(spaced, _DATE_TAG_PATTERN, "")).alias(
            "indicator"
        )
        obs_date = F.try_element_at(dates, F.lit(-1)).alias("obs_date")
        return F.when(F.forall(dates, F.isnotnull), F.struct(indicator, obs_date))

    return _eval_once(
        F.transform(
            F.regexp_extract_all(spaced, F.lit(_DATE_TAG_PATTERN)), _try_parse_date
        ),
        build_struct,
    )


def _eval_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return `function(value)`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), function)[0]


def _try_parse_date(text: Column) -> Column:
    # A cast alone would also accept year 0 and a trailing time component.
    return F.when(text.rlike(r"^(?!0000).{10}\z"), text.try_cast("date"))
