"""Command-line interface for the common jobs. See `python -m panelspark --help`."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from panelspark.layouts import LOADERS
from panelspark.operators.resample import align_dataset
from panelspark.plans.build import DEFAULT_INPUT_FOLDER, build_dataset, load_as
from panelspark.plans.incremental import FILES_PER_STEP, ResumableBuild
from panelspark.plans.loading import FaultyExportsError, load_workbooks
from panelspark.plans.recovery import recover_misnamed_exports
from panelspark.session import get_session
from panelspark.sources import snapshots
from panelspark.sources.workbooks import scan_workbooks
from panelspark.streaming.workbooks import watch_workbooks
from panelspark.workspace import materialize_table, temporary_stages

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if exports fail validation or no snapshot exists."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("panelspark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    try:
        with temporary_stages(spark):
            options.run(spark, options)
    except (FaultyExportsError, snapshots.NoSnapshotError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a folder tree of workbooks into a saved dataset."""
    result = build_dataset(spark, options.input, options.output, strict=options.strict)
    _log_report_summary(result.snapshot)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a chosen loader on a workbook, or on a folder of them, whatever they are called."""
    result = load_as(
        spark, options.input, options.loader, options.output, options.strict
    )
    _log_report_summary(result.snapshot)


def _run_recover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the files that a build skips for their names, each with the loader that fits it."""
    _log_report_summary(
        recover_misnamed_exports(scan_workbooks(spark, options.input)).save(
            options.output
        )
    )


def _run_resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build in recorded steps, or carry on where such a build stopped."""
    build = ResumableBuild(scan_workbooks(spark, options.input), options.output)
    _log_report_summary(build.run(options.files_per_step))


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check every workbook without saving anything."""
    load_workbooks(scan_workbooks(spark, options.input)).require_sound()
    log.info("all routed files are sound")


def _run_align(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save the newest snapshot again, moved to month and quarter ends."""
    cells = snapshots.read_latest_snapshot(spark, options.store).cells()
    aligned = materialize_table(align_dataset(cells, options.mode), "grain")
    _log_report_summary(snapshots.write_snapshot(aligned, options.output))


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one table per grain current while workbooks arrive."""
    job = watch_workbooks(spark, options.input, options.output)
    if options.once:
        job.catch_up()
    else:
        job.start()
        spark.streams.awaitAnyTermination()


def _log_report_summary(snapshot: snapshots.Snapshot) -> None:
    log.info(
        "saved %s in %s", ", ".join(snapshot.tables) or "no tables", snapshot.folder
    )
    for name, path in snapshot.reports.items():
        n_files = snapshot.report(name).select("path").distinct().count()
        log.info("%s: %d files, listed in %s", name, n_files, snapshot.locate(path))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelspark")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, reads_workbooks: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if reads_workbooks:
            subparser.add_argument(
                "--input", default=DEFAULT_INPUT_FOLDER, help="default: %(default)s"
            )
        return subparser

    build = add_command("build", _run_build)
    build.add_argument("--output", help="default: output_<timestamp>")
    build.add_argument(
        "--strict", action="store_true", help="save nothing if a file is faulty"
    )

    load = add_command("load", _run_load)
    load.add_argument(
        "--loader", required=True, choices=[loader.name for loader in LOADERS]
    )
    load.add_argument("--output", required=True)
    load.add_argument(
        "--strict", action="store_true", help="save nothing if a file is faulty"
    )

    add_command("recover", _run_recover).add_argument("--output", required=True)

    resume = add_command("resume", _run_resume)
    resume.add_argument("--output", required=True)
    resume.add_argument("--files-per-step", type=int, default=FILES_PER_STEP)

    add_command("validate", _run_validate)

    align = add_command("align", _run_align, reads_workbooks=False)
    align.add_argument(
        "--store", default=".", help="the folder that holds the snapshot folders"
    )
    align.add_argument(
        "--output", required=True, help="a folder not directly inside the store"
    )
    align.add_argument(
        "--mode", choices=["per_indicator", "last_cell"], default="per_indicator"
    )

    watch = add_command("watch", _run_watch)
    watch.add_argument("--output", required=True)
    watch.add_argument(
        "--once", action="store_true", help="stop when no new file is left"
    )
    return parser
