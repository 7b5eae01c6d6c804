"""Parse report period labels and compute calendar period ends."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.constants import complex_literal
from panelspark.grains import Period

# End month of Q1 to Q4, the interim report and the annual report.
PERIOD_MONTHS = {"一季": 3, "二季": 6, "三季": 9, "四季": 12, "中报": 6, "年报": 12}

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3}

# Captures the period name after the year, through the last 季 (quarter) or else 报 (report).
_REPORT_PERIOD_PATTERN = r"(?s)^(?!0000)[0-9]{4}年(.*季|.*报)"


def report_period_end(
    label: Column, period_months: Mapping[str, int] = PERIOD_MONTHS
) -> Column:
    """Return the end date of a period such as `2023年一季报` or `2023年中报`, or null if unknown."""
    period_name = F.regexp_extract(label, _REPORT_PERIOD_PATTERN, 1)
    month = F.try_element_at(
        complex_literal(dict(period_months), "map<string,int>"), period_name
    )
    return F.last_day(
        F.make_date(F.substring(label, 1, 4).try_cast("int"), month, F.lit(1))
    )


def period_end(date: Column | str, period: Period) -> Column:
    """Return the last calendar day of the date's month or quarter."""
    if period == "month":
        return F.last_day(date)
    return F.last_day(
        F.add_months(F.trunc(date, period), MONTHS_PER_PERIOD[period] - 1)
    )


def shift_period_end(end_date: Column | str, period: Period, n_periods: int) -> Column:
    """Return the period end `n_periods` periods after `end_date`."""
    return F.last_day(F.add_months(end_date, n_periods * MONTHS_PER_PERIOD[period]))
