"""Stock returns aligned to a shared trading calendar, for backtesting portfolios.

A price is a positive close, and a trading day is a date on which any stock has a price. Each
stock's daily series is stored in pages (arrays of consecutive days), so joining a position to a
year of data takes only a few rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.blocks import MOST_ROWS_PER_TASK
from panelspark.operators.joins import (
    Lookup,
    repartition_salted,
    join_lookup,
    get_rows_per_task,
)
from panelspark.operators.ranking import number_rows
from panelspark.plans import staged
from panelspark.session import get_task_count
from panelspark.workspace import materialize

# A ratio of consecutive prices outside this range is treated as a data error, not a market move.
PLAUSIBLE_GROWTH_RANGE = (0.5, 2.0)
DAYS_PER_PAGE = 64


def plausible_growth(price: Column, previous_price: Column) -> Column:
    """Return the ratio of two prices, or null if either is null or the ratio is out of range."""
    growth = price / previous_price
    return F.when(growth.between(*PLAUSIBLE_GROWTH_RANGE), growth)


@dataclass(frozen=True)
class PagedSeries:
    """A value per stock and trading day, stored in pages. Missing values fall back to `default`.

    Each page's `daily` array holds the values from `page_start` to the end of the page.
    """

    pages: Lookup
    default: float

    def on_day(
        self, df: DataFrame, day_col: str, output_col: str, salt_cols: Sequence[str]
    ) -> DataFrame:
        """Look up the value for each row's `stock_id` and `day_col`, and add it as `output_col`."""
        paged = df.withColumn("page", _page_number(F.col(day_col)))
        joined = join_lookup(paged, self.pages, ["stock_id", "page"], salt_cols, "left")
        return joined.select(*df.columns, self._at(F.col(day_col)).alias(output_col))

    def weighted_sums(
        self, holdings: DataFrame, portfolio_cols: Sequence[str]
    ) -> DataFrame:
        """Compute each portfolio's weighted `total` for every `day` from `first_day` to `last_day`.

        `holdings` must be materialized, with a `stock_id` and a `weight` in each row. The first of
        `portfolio_cols` identifies the owner, and each page is joined once for all of an owner's
        portfolios. Positions are exploded to days only after repartitioning by owner, so they are
        aggregated locally. To handle skew, hot stocks are salted in the join, and owners with many
        positions are salted in the aggregation.
        """
        owner_col, *period_cols = portfolio_cols
        first_day = F.col("first_day")
        last_day = F.col("last_day")
        page = F.col("page")
        positions_per_task = max(1, get_rows_per_task(holdings) // DAYS_PER_PAGE)
        salt_counts = holdings.groupBy(owner_col).agg(
            F.ceil(F.count("*") / positions_per_task).alias("ways")
        )
        skewed_owners = Lookup.of(salt_counts.where("ways > 1"))
        spans = holdings.groupBy(*portfolio_cols).agg(
            (F.max(last_day) - F.min(first_day) + 1).alias("n_days")
        )
        n_output_rows = spans.agg(F.sum("n_days")).first()[0] or 0
        n_tasks = max(
            get_task_count(holdings.sparkSession), n_output_rows // MOST_ROWS_PER_TASK
        )

        def get_page_numbers(position: Column) -> Column:
            return F.sequence(
                _page_number(position["first_day"]), _page_number(position["last_day"])
            )

        # An owner holds a stock at most once per period, so the calendar bounds the array size.
        positions = F.collect_list(
            F.struct(*period_cols, first_day, last_day, "weight")
        ).alias("uses")
        paged = (
            holdings.groupBy(owner_col, "stock_id")
            .agg(positions)
            .withColumn(
                "pages",
                F.array_distinct(F.flatten(F.transform("uses", get_page_numbers))),
            )
            .select(owner_col, "stock_id", "uses", F.explode("pages").alias("page"))
            .withColumn(
                "uses",
                F.filter("uses", lambda x: F.array_contains(get_page_numbers(x), page)),
            )
        )

        def join_pages(df: DataFrame) -> DataFrame:
            return join_lookup(
                df, self.pages, ["stock_id", "page"], [owner_col], "left"
            )

        def repartition_by_owner(df: DataFrame) -> DataFrame:
            if skewed_owners.empty:
                return df.repartition(n_tasks, owner_col)
            with_salt_counts = join_lookup(
                df, skewed_owners, [owner_col], ["stock_id"], "left"
            )
            return repartition_salted(
                with_salt_counts,
                [owner_col, "page"],
                F.coalesce("ways", F.lit(1)),
                ["stock_id"],
            )

        rows = (
            join_pages(repartition_by_owner(paged))
            if self.pages.small
            else repartition_by_owner(join_pages(paged))
        )
        rows = rows.select(owner_col, "page", "page_start", "daily", F.inline("uses"))
        start = page * DAYS_PER_PAGE
        days = F.sequence(
            F.greatest(first_day, start), F.least(last_day, start + DAYS_PER_PAGE - 1)
        )
        return (
            rows.withColumn("day", F.explode(days))
            .groupBy(*portfolio_cols, "day")
            .agg(F.sum(F.col("weight") * self._at(F.col("day"))).alias("total"))
        )

    def _at(self, day: Column) -> Column:
        offset = (day - F.col("page_start")).cast("int")
        return F.coalesce(F.get("daily", offset), F.lit(self.default))


@dataclass(frozen=True)
class MarketData:
    """A trading calendar and the price changes of every stock.

    `calendar` maps each trading `obs_date` to a `day` index from 1 to `n_days`. `moves` holds each
    price's `growth`: its ratio to the stock's previous price, regardless of the gap between them.
    Growth is 1 for a stock's first price and for out-of-range ratios.
    """

    calendar: Lookup
    n_days: int
    moves: DataFrame

    @classmethod
    def of(cls, stock_obs: DataFrame) -> Self:
        """Merge the closing prices from staged stock exports and build the trading calendar."""
        stock_window = Window.partitionBy("stock_id").orderBy("obs_date")
        growth = plausible_growth(F.col("num"), F.lag("num").over(stock_window))
        prices = materialize(
            staged.get_positive_readings(
                stock_obs, "stock_id", ["close"], whole_series=True
            ).select(
                "stock_id", "obs_date", F.coalesce(growth, F.lit(1.0)).alias("growth")
            )
        )
        calendar = Lookup.of(
            number_rows(prices.select("obs_date").distinct(), ["obs_date"], "day")
        )
        moves = join_lookup(prices, calendar, ["obs_date"], ["stock_id"])
        return cls(calendar, calendar.table.count(), moves)

    def days_through(self, dates: DataFrame) -> Lookup:
        """Map each distinct `date` to the last trading `day` on or before it, or 0 if none exists.

        `dates` must have a single column. The unpartitioned window holds at most two rows per
        date, so its size is bounded by the calendar.
        """
        query_dates = (
            dates.toDF("date").distinct().withColumn("day", F.lit(0).cast("long"))
        )
        trading_days = self.calendar.table.select(
            F.col("obs_date").alias("date"), "day"
        )
        latest_day = F.max("day").over(Window.orderBy("date"))
        resolved = (
            query_dates.union(trading_days)
            .withColumn("latest", latest_day)
            .where("day = 0")
        )
        return Lookup.of(resolved.select("date", F.col("latest").alias("day")))

    def returns(self) -> PagedSeries:
        """Compute daily simple returns (growth - 1), using 0 for days without a price."""
        has_price = F.col("day") == F.col("priced_day")
        return self._series(
            self.moves, F.when(has_price, F.col("growth") - 1).otherwise(0.0), 0.0
        )

    def levels(self) -> PagedSeries:
        """Compute the cumulative product of growth, forward-filled over days without a price."""
        cumulative_window = Window.partitionBy("stock_id").orderBy("day")
        moves = self.moves.withColumn(
            "level", F.product("growth").over(cumulative_window)
        )
        return self._series(moves, F.col("level"), 1.0)

    def _series(self, moves: DataFrame, value: Column, default: float) -> PagedSeries:
        """Build pages starting at each stock's first price.

        `value` is evaluated against the latest row of `moves` as of each day.
        """
        stock_window = Window.partitionBy("stock_id").orderBy("day")
        valid_until = F.lead("day", default=self.n_days + 1).over(stock_window) - 1
        entries = F.sort_array(F.collect_list(F.struct("day", value.alias("number"))))
        pages = (
            moves.withColumns({"priced_day": F.col("day"), "until": valid_until})
            .withColumn("day", F.explode(F.sequence("priced_day", "until")))
            .groupBy("stock_id", _page_number(F.col("day")).alias("page"))
            .agg(F.min("day").alias("page_start"), entries["number"].alias("daily"))
        )
        return PagedSeries(Lookup.of(pages), default)


def _page_number(day: Column) -> Column:
    return F.floor(day / DAYS_PER_PAGE)
