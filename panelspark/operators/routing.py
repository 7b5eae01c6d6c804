"""Route each file to a loader based on its file name."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.layouts import DEFAULT_RULES, ExportRules

WORKBOOK_SUFFIX = ".xlsx"


def is_hidden(path: Column) -> Column:
    """Check whether the file name or any parent folder name starts with a dot."""
    return path.startswith(".") | path.contains("/.")


def is_export(path: Column) -> Column:
    """Check whether the path is a workbook that is neither hidden nor in a hidden folder."""
    return path.endswith(WORKBOOK_SUFFIX) & ~is_hidden(path)


def route_files(files_df: DataFrame, rules: ExportRules = DEFAULT_RULES) -> DataFrame:
    """Add `file_name`, `loader` and `status` to any DataFrame with a relative `path`.

    The status is `routed` for files with a loader, `unmatched` for other workbooks, and `ignored`
    for the rest. Matching is case-sensitive, and folder names never select a loader.
    """
    is_export_file = is_export(F.col("path"))
    file_name = F.col("file_name")
    prefix_matches = [
        F.when(
            reduce(operator.or_, map(file_name.startswith, loader.prefixes)),
            loader.name,
        )
        for loader in rules.loaders
    ]
    matched_loader = F.when(is_export_file, F.coalesce(*prefix_matches))
    status = (
        F.when(F.isnotnull("loader"), "routed")
        .when(~is_export_file, "ignored")
        .otherwise("unmatched")
    )
    return (
        files_df.withColumn("file_name", F.substring_index("path", "/", -1))
        .withColumn("loader", F.coalesce(F.lit(rules.forced_loader), matched_loader))
        .withColumn("status", status)
    )


def keep_routed(files_df: DataFrame, rules: ExportRules = DEFAULT_RULES) -> DataFrame:
    """Filter to rows whose file has a loader and add the `loader` column."""
    return (
        route_files(files_df, rules)
        .where(F.isnotnull("loader"))
        .drop("file_name", "status")
    )


def skipped_files(files_df: DataFrame, rules: ExportRules = DEFAULT_RULES) -> DataFrame:
    """Return the `path` and `status` of files without a loader."""
    return (
        route_files(files_df, rules).where(F.isnull("loader")).select("path", "status")
    )
