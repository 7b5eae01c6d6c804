"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

Each document has a deterministic sampling hash, `draw`. A source contributes all its documents for
a whole number of epochs, plus one extra copy of those whose hash is below its threshold. The
threshold comes from a histogram of word counts by hash prefix, refining only the bucket where the
budget runs out. A larger budget only raises thresholds, so each mix contains every smaller one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.constants import complex_literal
from panelspark.llm.documents import repeated
from panelspark.operators.joins import join_lookup
from panelspark.operators.ranking import number_rows, running_totals
from panelspark.workspace import materialize, materialize_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DRAW_BITS = 60
BUCKET_BITS = 12


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialise each document's `source`, word count (`size`) and hash (`draw`) for mix planning.

    Rows with the same id and text have the same hash, so they are sampled equally often.

    Null and empty texts have size 0, and a null id is treated like any other id. Empty input
    returns no rows. Each text is held in memory in full while its words are counted.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return materialize_table(
        docs.select("doc_id", "source", word_count.alias("size"), _sampling_hash(seed))
    )


def assign_cyclic_weights(
    doc_stats: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign `weight_cycle` round-robin to the sources in code point order, nulls last."""
    sources = (
        doc_stats.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    )
    numbered = number_rows(sources, ["unnamed", "source"], into="place")
    weight = complex_literal(list(weight_cycle), "array<double>")[
        (F.col("place") - 1) % len(weight_cycle)
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float,
) -> DataFrame:
    """Compute `source_size`, `target`, full `epochs` and `threshold` per `budget` and `source`.

    A budget is a multiple of the corpus word count, allocated to sources by `weight`. Each target
    is capped at `max_epochs` times the source's size, and the excess is redistributed. A null
    source is treated like any other. Sources with no positive weight or no words contribute
    nothing. Sampled words differ from the target by at most half the threshold document's size.
    """
    source_sizes = doc_stats.groupBy(_null_safe_source_key()).agg(
        F.sum("size").alias("source_size")
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.sum("weight").alias("weight"))
    )
    cap = (F.col("source_size") * float(max_epochs)).alias("cap")
    sources = materialize(
        source_sizes.join(source_weights, "pool", "left").select("*", cap)
    )

    rounded_target = "bigint(round(target))"
    targets = (
        sources.select("*", F.inline(_compute_water_filling_levels(sources, budgets)))
        .withColumn("target", F.expr("least(cap, nvl(level * weight, 0))"))
        .withColumn("epochs", F.expr(f"{rounded_target} div greatest(source_size, 1)"))
        .withColumn("remaining", F.expr(f"{rounded_target} - epochs * source_size"))
    )
    return targets.join(
        _find_sampling_thresholds(doc_stats, targets), ["pool", "budget"], "left"
    ).selectExpr(
        "budget",
        "pool.source",
        "source_size",
        "target",
        "epochs",
        "nvl(threshold, 0) as threshold",
    )


def count_copies(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per input row and budget, with its source's plan and the `copies` to sample."""
    keyed_plan = plan.select(
        _null_safe_source_key(),
        "budget",
        "source_size",
        "target",
        "epochs",
        "threshold",
    )
    joined = join_lookup(
        doc_stats.select("*", _null_safe_source_key()), keyed_plan, ["pool"], ["draw"]
    )
    return joined.withColumn("copies", F.expr("epochs + int(draw < threshold)")).drop(
        "pool"
    )


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Resample `docs` according to a single-budget plan, preserving all columns.

    Duplicate rows are sampled equally often. A corpus with no words produces an empty mix.
    """
    hashed_docs = docs.select(
        F.struct("*").alias("doc"), "source", _sampling_hash(seed)
    )
    return repeated(count_copies(hashed_docs, plan), "copies").select("doc.*")


def _sampling_hash(seed: int) -> Column:
    digest = F.xxhash64(F.lit(seed), "doc_id", "text")
    return F.shiftrightunsigned(digest, 64 - DRAW_BITS).alias("draw")


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("pool")


def _compute_water_filling_levels(
    sources: DataFrame, budgets: Sequence[float]
) -> Column:
    """Compute the `level` (words per unit of weight) at which the targets sum to each `budget`.

    Sources reach their caps in order of cap / weight. Each candidate level assumes that a prefix of
    them is capped. No candidate is too high and the true prefix is exact, so the maximum is used.
    """
    (total_words,) = sources.agg(F.sum("source_size")).first()
    weighted = sources.where("weight > 0").selectExpr(
        "*", "0 as mix", "cap / weight as full_at"
    )
    cumulative = running_totals(
        weighted, ["mix"], ["full_at", "pool"], ["cap", "weight"]
    )
    uncapped_weight = F.col("weight_total") - F.col("weight_before")
    budgets = sorted(set(map(float, budgets)))
    levels = cumulative.agg(
        *[
            F.max(
                F.try_divide(
                    b * (total_words or 0) - F.col("cap_before"), uncapped_weight
                )
            )
            for b in budgets
        ]
    ).first()
    rows = [
        {"budget": budget, "level": level} for budget, level in zip(budgets, levels)
    ]
    return complex_literal(rows, "array<struct<budget: double, level: double>>")


def _find_sampling_thresholds(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold per source and budget that samples closest to `remaining` words."""
    nonempty_docs = doc_stats.where("size > 0").select(
        _null_safe_source_key(), "draw", "size"
    )
    search_state = targets.where("remaining > 0").withColumn(
        "prefix", F.lit(0).cast("long")
    )
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        candidates = nonempty_docs.withColumn(
            "prefix", F.shiftright("draw", shift + BUCKET_BITS)
        )
        if shift + BUCKET_BITS < DRAW_BITS:
            boundary_buckets = search_state.select("pool", "prefix")
            candidates = join_lookup(
                candidates, boundary_buckets, ["pool", "prefix"], ["draw"], "left_semi"
            )
        search_state = materialize(
            _build_histogram(candidates, shift)
            .join(
                search_state.select("pool", "prefix", "budget", "remaining"),
                ["pool", "prefix"],
            )
            .where("before <= remaining and remaining < before + words")
            .withColumns(
                {"prefix": F.col("bucket"), "remaining": F.expr("remaining - before")}
            )
        )
        if search_state.where("lowest < highest").isEmpty():
            break
    threshold_expr = "lowest + int(2 * remaining >= words) as threshold"
    return search_state.selectExpr("pool", "budget", threshold_expr)


def _build_histogram(df: DataFrame, shift: int) -> DataFrame:
    """Sum `words` per hash bucket, with an exclusive running total (`before`) within each prefix."""
    buckets = df.groupBy(
        "pool", "prefix", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    running_total = F.sum("words").over(
        Window.partitionBy("pool", "prefix").orderBy("bucket")
    )
    return buckets.withColumn("before", running_total - F.col("words"))
