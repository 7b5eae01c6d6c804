"""Recover misnamed workbooks that a build skips by detecting the best loader for each.

Every file is decoded once. A skipped file's rows are then replicated into one trial per loader and
loaded in the same plan, with the same checks, as the routed files. A trial whose header does not
match is rejected before any data row is unpivoted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.grains import CELL_KEY, KEY_TYPES
from panelspark.layouts import DEFAULT_RULES, ExportRules
from panelspark.operators.headers import describe_sheets
from panelspark.operators.joins import Lookup, join_lookup
from panelspark.operators.merge import first_by, union_sheets
from panelspark.operators.routing import is_hidden, route_files
from panelspark.plans.loading import load_described_sheets
from panelspark.sources.snapshots import Snapshot, write_snapshot
from panelspark.sources.workbooks import read_sheets
from panelspark.workspace import materialize, materialize_table

_INDICATOR_KEYS = ["grain", "indicator"]
_TRIAL_KEYS = ["path", "loader"]


@dataclass(frozen=True)
class RecoveryResult:
    """Recovered data and diagnostics for the skipped files.

    `cells` holds the unmerged observations with their `path`, selected `loader`, and an `is_new`
    flag for cells absent from the valid routed files. `trials` holds the `score` and `faults` of
    every loader that produced observations or faults for a file. `unfit` holds the `reason` for
    each unrecoverable file: `unreadable`, `faulty` under every loader with a matching layout, or
    `unrecognised`.
    """

    cells: DataFrame
    trials: DataFrame
    unfit: DataFrame

    def save(self, folder: str) -> Snapshot:
        """Write the cells as wide tables with one row per key and file, along with both reports."""
        reports = {"trials": self.trials, "unfit": self.unfit}
        return write_snapshot(self.cells, folder, reports=reports, extra_keys=["path"])


def recover_misnamed_exports(
    files: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> RecoveryResult:
    """Find a loader for every non-hidden skipped file, regardless of its extension.

    A loader's score is the number of observations whose grain and indicator also appear in a valid
    routed file, which distinguishes stocks from funds. Any fault sets the score to 0. The loader
    with the highest positive score is selected, with ties broken by ascending loader name.
    """
    decoded = read_sheets(files.where(~is_hidden(F.col("path"))))
    rows = _expand_loader_trials(decoded.rows, rules)
    load_result = load_described_sheets(
        rows, Lookup.of(describe_sheets(rows, rules)), rules
    )
    observations = _parse_trial_paths(load_result.observations())
    routed_obs = observations.where("is_routed")
    trial_obs = observations.where("not is_routed")

    trials = materialize(
        _score_trials(trial_obs, routed_obs, _parse_trial_paths(load_result.faults))
    )
    best_loaders = first_by(
        trials.where("score > 0"), ["path"], [-F.col("score"), "loader"], ["loader"]
    )
    loader_lookup = Lookup.of(best_loaders)
    cells = _flag_new_cells(
        materialize(join_lookup(trial_obs, loader_lookup, _TRIAL_KEYS, CELL_KEY)),
        routed_obs,
    )

    skipped = (
        route_files(decoded.files, rules)
        .where("loader is null")
        .select("path", "error")
    )
    return RecoveryResult(
        materialize_table(cells, "grain"),
        trials,
        _find_unrecoverable_files(skipped, trials),
    )


def _expand_loader_trials(rows: DataFrame, rules: ExportRules) -> DataFrame:
    """Assign each row its file's loader, or all loaders if unrouted, with a `path` per trial."""
    routed = route_files(rows, rules).withColumn("is_routed", F.isnotnull("loader"))
    all_loaders = F.lit([loader.name for loader in rules.loaders])
    loaders = F.when(F.col("is_routed"), F.array("loader")).otherwise(all_loaders)
    return (
        routed.withColumn("loader", F.explode(loaders))
        .withColumn(
            "path",
            F.concat_ws("/", F.col("is_routed").cast("string"), "loader", "path"),
        )
        .select(*rows.columns, "loader")
    )


def _parse_trial_paths(rows: DataFrame) -> DataFrame:
    parts = F.split("path", "/", 3)
    return rows.withColumns(
        {"is_routed": parts[0] == "true", "loader": parts[1], "path": parts[2]}
    )


def _score_trials(
    trial_obs: DataFrame, routed_obs: DataFrame, faults: DataFrame
) -> DataFrame:
    counts = trial_obs.groupBy(*_TRIAL_KEYS, *_INDICATOR_KEYS).count()
    known_indicators = (
        routed_obs.select(*_INDICATOR_KEYS)
        .distinct()
        .withColumn("is_familiar", F.lit(True))
    )
    scored = join_lookup(
        materialize(counts), known_indicators, _INDICATOR_KEYS, _TRIAL_KEYS, "left"
    )
    return (
        union_sheets(
            [scored, faults.where("not is_routed").select(*_TRIAL_KEYS, "fault")]
        )
        .groupBy(*_TRIAL_KEYS)
        .agg(
            F.expr("sum(if(is_familiar, count, 0)) as score"),
            F.sort_array(F.collect_set("fault")).alias("faults"),
        )
    )


def _flag_new_cells(cells: DataFrame, routed_obs: DataFrame) -> DataFrame:
    """Flag cells absent from routed files, using the smaller recovered key set as the lookup."""
    key = F.struct("grain", *KEY_TYPES, "indicator").alias("key")
    recovered_keys = cells.select(key).distinct()
    matched = join_lookup(
        routed_obs.select(key, "path"), recovered_keys, ["key"], ["path"], "left_semi"
    )
    existing_keys = matched.select("key").distinct().withColumn("is_old", F.lit(True))
    flagged = join_lookup(
        cells.select("*", key), existing_keys, ["key"], ["path"], "left"
    )
    return flagged.select(
        *_TRIAL_KEYS, *CELL_KEY, "cell", F.isnull("is_old").alias("is_new")
    )


def _find_unrecoverable_files(skipped: DataFrame, trials: DataFrame) -> DataFrame:
    matches_layout = ~F.array_contains("faults", "layout")
    is_valid = F.expr("size(faults) = 0")
    reason = (
        F.when(F.max("error").isNotNull(), "unreadable")
        .when(F.some(matches_layout) & ~F.some(is_valid), "faulty")
        .otherwise("unrecognised")
    )
    return (
        union_sheets([skipped, trials])
        .groupBy("path")
        .agg(
            reason.alias("reason"),
            F.max("error").alias("detail"),
            F.max("score").alias("best"),
        )
        .where("zeroifnull(best) = 0")
        .drop("best")
    )
