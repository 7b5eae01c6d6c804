"""Export formats: four sheet layouts and the file name prefixes that select them."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from panelspark.functions.cells import MISSING_TEXTS
from panelspark.functions.periods import PERIOD_MONTHS
from panelspark.functions.ranks import PEER_RANK


@dataclass(frozen=True)
class Layout:
    """The structure of a sheet. Row indexes are zero-based, and row 0 is always a title."""

    name: str
    last_header_row: int
    data_from: int
    key_columns: int
    filler_columns: int = 0
    drops_footer: bool = False
    needs_complete_rows: bool = False


# Keys: id, name, indicator. One column per date.
SERIES = Layout(
    "series", last_header_row=1, data_from=2, key_columns=3, drops_footer=True
)
# Keys: id, name. One column per heading, which may include a date tag.
TAGGED = Layout("tagged", last_header_row=1, data_from=3, key_columns=2)
# Keys: id, name. One column per report period and indicator.
SUMMARY = Layout(
    "summary",
    last_header_row=2,
    data_from=3,
    key_columns=2,
    filler_columns=3,
    needs_complete_rows=True,
)
# Keys: fund id, fund name, report period, stock id, stock name. One column per indicator.
HOLDINGS = Layout(
    "holdings",
    last_header_row=1,
    data_from=2,
    key_columns=5,
    filler_columns=2,
    drops_footer=True,
)


@dataclass(frozen=True)
class Loader:
    """Maps file name prefixes to a sheet layout and an entity type (stock or fund).

    In row 1, the first `unlabelled` cells must be missing, and the first cell must match
    `code_header` if it is set.
    """

    name: str
    entity: str
    layout: Layout
    prefixes: tuple[str, ...]
    unlabelled: int = 0
    code_header: str | None = None


# Each export is routed to the first loader with a matching file name prefix.
LOADERS = (
    Loader(
        "stock_tagged",
        "stock",
        TAGGED,
        (
            "stock.shareholder_ratio",
            "stock.avg_value",
            "stock.static_info",
            "stock.dynamic_indicators",
            "stock.static_indicators",
        ),
        unlabelled=2,
    ),
    Loader("stock_series", "stock", SERIES, ("stock",), unlabelled=3),
    Loader(
        "fund_tagged",
        "fund",
        TAGGED,
        ("funds.static_info", "funds.dynamic_indicators"),
        unlabelled=2,
    ),
    Loader(
        "fund_series",
        "fund",
        SERIES,
        ("funds.perf_indicator", "funds.value_indicator"),
        unlabelled=1,
    ),
    Loader("fund_summary", "fund", SUMMARY, ("funds.perf_summary",)),
    Loader(
        "fund_holdings",
        "fund",
        HOLDINGS,
        ("funds.topn_stocks_detail",),
        code_header="代码",
    ),
)

# "Data source:", the prefix of the attribution line below the last data row.
FOOTER_MARKER = "数据来源："


@dataclass(frozen=True)
class ExportRules:
    """Parsing rules for one vendor's exports. Override fields to support another vendor.

    If `forced_loader` is set, every file is routed to that loader regardless of its file name.
    """

    loaders: tuple[Loader, ...] = LOADERS
    footer_mark: str = FOOTER_MARKER
    rank_indicator: str = PEER_RANK
    missing_texts: tuple[str, ...] = MISSING_TEXTS
    period_months: Mapping[str, int] = field(default_factory=PERIOD_MONTHS.copy)
    forced_loader: str | None = None

    def __post_init__(self):
        if self.forced_loader not in (None, *[loader.name for loader in self.loaders]):
            raise ValueError(f"unknown loader: {self.forced_loader!r}")


DEFAULT_RULES = ExportRules()
