"""Exact Jaccard similarity self-join that avoids an all-pairs comparison.

The input has one row per distinct `scope`, `owner` and `item`; an owner's items within a scope form
its set. Three optimisations reduce the cost. Identical sets are deduplicated before comparison. Two
sets are compared only if they share one of their rarest items, so very frequent items generate no
candidate pairs (prefix and positional filtering: Xiao, Wang, Lin and Yu, 2008). Sets are kept as
one row per item, so no set has to fit in a single task.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.graph import connected_components
from panelspark.operators.joins import Lookup, join_lookup, join_many_to_many
from panelspark.operators.ranking import running_totals
from panelspark.workspace import materialize, materialize_table

# Buckets with more than HOT_BUCKET_SIZE sets are compared in rounds, with the number of leaders
# growing by LEADER_GROWTH_FACTOR each round.
HOT_BUCKET_SIZE = 64
LEADER_GROWTH_FACTOR = 4

_BUCKET_KEY = ["scope", "item"]
_PAIR_COLUMNS = ["set_a", "size_a", "set_b", "size_b"]


def find_similar_pairs(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return owner pairs (`owner_a` < `owner_b`) per scope whose similarity meets `threshold`."""
    index = _SetIndex(members_df, threshold)
    duplicate_sets_df = (
        index.owners.table.groupBy("set_id", "size").count().where("count > 1")
    )
    similar_df = index.verify(index.candidates())
    matches_df = similar_df.union(
        duplicate_sets_df.select("set_id", "set_id", "size", "size")
    )
    owners_a = index.owners.select("scope", set_a="set_id", a="owner")
    owners_b = index.owners.select(set_b="set_id", b="owner")
    owner_matches_df = join_many_to_many(owners_a.table, matches_df, ["set_a"], ["a"])
    return (
        join_many_to_many(owner_matches_df, owners_b, ["set_b"], ["a"])
        .where("set_a != set_b or a < b")
        .selectExpr(
            "scope",
            "least(a, b) as owner_a",
            "greatest(a, b) as owner_b",
            "n_shared",
            "n_either",
        )
    )


def cluster_similar_sets(
    members_df: DataFrame, threshold: Fraction, crowded: int = HOT_BUCKET_SIZE
) -> DataFrame:
    """Label each `scope` and `owner` with its connected component (`family`) of similar sets."""
    index = _SetIndex(members_df, threshold)
    owners_df = _with_cluster_labels(
        index.owners.table, index.spanning_links(crowded), "owner"
    )
    return owners_df.select("scope", "owner", "family")


class _SetIndex:
    """Index of distinct sets with their owners, items and prefixes (rarest items)."""

    def __init__(self, members_df: DataFrame, threshold: Fraction):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must lie above 0 and at most at 1")
        self.threshold = threshold
        members_df = materialize(members_df)
        set_hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2)]
        fingerprint = F.md5(F.concat_ws(" ", "scope", F.count("*"), *set_hashes))
        # Each item flips one bit, so the Hamming distance between two sketches is a lower bound on
        # the size of their sets' symmetric difference.
        sketch = F.expr("bit_xor(shiftleft(1L, hash(item) & 63))")
        self.owners = Lookup.of(
            members_df.groupBy("scope", "owner").agg(
                fingerprint.alias("set_id"),
                F.count("*").alias("size"),
                sketch.alias("sketch"),
            )
        )
        labelled_df = join_lookup(members_df, self.owners, ["scope", "owner"], ["item"])
        self.items = Lookup.of(
            labelled_df.select("set_id", "size", "sketch", *_BUCKET_KEY).distinct()
        )

        items_df = self.items.table
        item_counts_df = join_lookup(
            items_df, items_df.groupBy(*_BUCKET_KEY).count(), _BUCKET_KEY, ["set_id"]
        )
        ranked_df = running_totals(
            item_counts_df.withColumn("n", F.lit(1)),
            ["set_id"],
            ["count", "item"],
            ["n"],
        ).selectExpr(*items_df.columns, "count", "size - n_before as rest")
        # `rest` counts this item and all more frequent items in its set. It is an upper bound on
        # the overlap with another set if this is the rarest item they share.
        in_prefix = _meets_threshold(F.col("rest"), threshold, F.col("size")) & (
            F.col("count") > 1
        )
        self.prefixes = materialize(ranked_df.where(in_prefix).drop("count"))

    def candidates(self) -> DataFrame:
        """Return candidate pairs that could meet the threshold, matching smaller sets to larger."""
        min_overlap_ratio = 2 * self.threshold / (1 + self.threshold)
        short_prefixes_df = self.prefixes.where(
            _meets_threshold(F.col("rest"), min_overlap_ratio, F.col("size"))
        )
        pairs_df = join_many_to_many(
            _select_join_side(self.prefixes, "b"),
            _select_join_side(short_prefixes_df, "a"),
            _BUCKET_KEY,
            ["set_b"],
        )
        return self._promising(
            pairs_df.where("size_a < size_b or size_a = size_b and set_a < set_b")
        )

    def verify(self, pairs_df: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with `n_shared` and `n_either` counts."""
        items_a = self.items.select("item", set_a="set_id")
        items_b = self.items.select("item", set_b="set_id")
        probes_df = join_lookup(
            materialize(pairs_df.distinct()), items_a, ["set_a"], ["set_b"]
        )
        return (
            join_lookup(probes_df, items_b, ["set_b", "item"], ["set_a"], "left_semi")
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.count("*").alias("n_shared"))
            .selectExpr(
                "set_a", "set_b", "n_shared", "size_a + size_b - n_shared as n_either"
            )
            .where(
                _meets_threshold(F.col("n_shared"), self.threshold, F.col("n_either"))
            )
        )

    def spanning_links(self, crowded: int) -> DataFrame:
        """Return a subset of the similarity edges that preserves the connected components.

        Each round compares a bucket's sets with a new batch of leaders, then updates the clusters.
        Members of a bucket's largest cluster are not compared with each other again, which avoids
        quadratic cost for a large cluster of near-duplicates.
        """
        bucket_sizes = Lookup.of(self.prefixes.groupBy(*_BUCKET_KEY).count())
        is_hot_bucket = F.col("count") > crowded
        slot_offset = max(crowded // LEADER_GROWTH_FACTOR, 1)
        leader_slot = F.when(
            is_hot_bucket, F.pmod(F.xxhash64("set_id", "item"), "count")
        ).otherwise(0)
        slotted_df = join_lookup(
            self.prefixes, bucket_sizes, _BUCKET_KEY, ["set_id"]
        ).withColumn("place", leader_slot)
        singletons_df = slotted_df.selectExpr(
            "*", "set_id as family", "false as in_largest"
        )
        edges_df = self._link_leaders(singletons_df, F.col("place") < slot_offset)
        (max_bucket_size,) = (
            bucket_sizes.table.where(is_hot_bucket).agg(F.max("count")).first()
        )
        while slot_offset < (max_bucket_size or 0):
            labelled_df = _label_prefix_clusters(
                slotted_df.where(is_hot_bucket & (F.col("count") > slot_offset)),
                edges_df,
            )
            is_leader = F.col("place").between(
                slot_offset, slot_offset * LEADER_GROWTH_FACTOR - 1
            )
            edges_df = edges_df.union(self._link_leaders(labelled_df, is_leader))
            slot_offset = slot_offset * LEADER_GROWTH_FACTOR
        return edges_df

    def _link_leaders(self, labelled_df: DataFrame, is_leader: Column) -> DataFrame:
        """Find similar pairs between leaders and sets from other clusters in the same bucket."""
        join_flags = F.expr("explode(if(in_largest, array(false), array(false, true)))")
        leaders_df = _select_join_side(
            labelled_df.where(is_leader).withColumn("in_largest", join_flags),
            "a",
            "in_largest",
        )
        candidates_df = _select_join_side(labelled_df, "b", "in_largest")
        pairs_df = join_many_to_many(
            candidates_df, leaders_df, [*_BUCKET_KEY, "in_largest"], ["set_b"]
        )
        return materialize_table(
            self.verify(self._promising(pairs_df.where("family_a != family_b")))
        )

    def _promising(self, pairs_df: DataFrame) -> DataFrame:
        """Prune pairs with the positional and sketch filters, and order each pair by set ID."""
        max_overlap = F.least(
            "rest_a",
            "rest_b",
            F.expr("(size_a + size_b - bit_count(sketch_a ^ sketch_b)) div 2"),
        )
        min_overlap_ratio = self.threshold / (1 + self.threshold)
        set_structs = [
            F.expr(f"struct(set_{side} as id, size_{side} as size)") for side in "ab"
        ]
        return (
            pairs_df.where(
                _meets_threshold(
                    max_overlap, min_overlap_ratio, F.expr("size_a + size_b")
                )
            )
            .select(
                F.least(*set_structs).alias("a"), F.greatest(*set_structs).alias("b")
            )
            .select("a.*", "b.*")
            .toDF(*_PAIR_COLUMNS)
        )


def _with_cluster_labels(
    sets_df: DataFrame, edges_df: DataFrame, salt_column: str
) -> DataFrame:
    """Label each `set_id` with its connected component in a `family` column."""
    components_df = connected_components(
        edges_df.selectExpr("set_a as src", "set_b as dst")
    )
    set_components_df = components_df.withColumnRenamed("node", "set_id")
    joined_df = join_lookup(
        sets_df, set_components_df, ["set_id"], [salt_column], "left"
    )
    return joined_df.withColumn("family", F.coalesce("component", "set_id")).drop(
        "component"
    )


def _label_prefix_clusters(prefixes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add each prefix's cluster label (`family`) and flag the largest cluster in each bucket."""
    labelled_df = materialize_table(_with_cluster_labels(prefixes_df, edges_df, "item"))
    cluster_sizes_df = labelled_df.groupBy(*_BUCKET_KEY, "family").count()
    largest_cluster = F.max_by("family", F.struct("count", "family")).alias("largest")
    joined_df = join_lookup(
        labelled_df,
        cluster_sizes_df.groupBy(*_BUCKET_KEY).agg(largest_cluster),
        _BUCKET_KEY,
        ["set_id"],
    )
    return joined_df.withColumn("in_largest", F.expr("family = largest"))


def _select_join_side(prefixes_df: DataFrame, side: str, *extra_keys: str) -> DataFrame:
    names = [
        name
        for name in ("size", "rest", "sketch", "family")
        if name in prefixes_df.columns
    ]
    alias_exprs = [f"{name} as {name}_{side}" for name in names]
    return prefixes_df.selectExpr(
        *_BUCKET_KEY, *extra_keys, f"set_id as set_{side}", *alias_exprs
    )


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator
