"""Entity resolution for securities, keeping each history continuous across name and id changes.

A name match alone is weak evidence, because names are reused across securities. Two ids with the
same name are linked only if most of their overlapping observations are also equal.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.graph import connected_components
from panelspark.operators.joins import Lookup, join_lookup, join_many_to_many
from panelspark.operators.merge import first_by, union_sheets
from panelspark.plans import staged
from panelspark.session import run_concurrently
from panelspark.workspace import materialize, materialize_table, save_table

_OBSERVATION_KEY = ["obs_date", "indicator"]
_LATEST_EXPORT_FIRST = "timestamp_ntz'1970-01-01' - exported_at"


def stitch_security_histories(
    stock_obs: DataFrame, fund_obs: DataFrame, output_folder: str
) -> DataFrame:
    """Stitch stocks and funds separately, saving `<type>_identities` and `<type>_series`."""
    jobs = [
        partial(stitch_histories, obs, entity_type, output_folder)
        for entity_type, obs in (("stock", stock_obs), ("fund", fund_obs))
    ]
    return union_sheets(run_concurrently(stock_obs.sparkSession, jobs))


def stitch_histories(obs: DataFrame, entity_type: str, output_folder: str) -> DataFrame:
    """Map a series table's observations to their current `security_id` and `security_name`.

    A security is a connected component of linked ids. The most recently exported id (the smallest
    on ties) is canonical and takes precedence for each observation. `source_id` records which id
    supplied the value.
    """
    renamed = obs.withColumnsRenamed(
        {f"{entity_type}_id": "id", f"{entity_type}_name": "name"}
    )
    observations = materialize_table(staged.get_readings(renamed, "id"))
    names = materialize(
        renamed.where("id is not null")
        .groupBy("id", "name")
        .agg(F.max("exported_at").alias("exported_at"))
    )
    components = link_ids(
        names.select("id", "name").dropna(), observations.where("num != 0")
    )
    identities = save_table(
        _resolve_identities(names, components),
        f"{output_folder}/{entity_type}_identities",
    )
    stitched = _merge_linked_observations(
        observations, identities, Lookup.of(components.select("id"))
    )
    series = stitched.select(F.lit(entity_type).alias("entity_type"), "*")
    series_folder = f"{output_folder}/{entity_type}_series"
    return save_table(series.withColumnRenamed("id", "source_id"), series_folder)


def link_ids(names: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the connected `component` of every `id` that is linked to another id.

    Candidates share a blocking key (`clue`): a name plus one identical observation. The first pass
    compares each id only with the smallest id in each of its blocks, which links even large
    clusters of duplicates. The second pass does pairwise comparisons only for ids that share a
    block but are still in different components.
    """
    shared_names = names.groupBy("name").count().where("count > 1").select("name")
    candidate_ids = Lookup.of(join_lookup(names, shared_names, ["name"], ["id"]))
    observations = Lookup.of(
        join_lookup(observations, candidate_ids, ["id"], _OBSERVATION_KEY, "left_semi")
    )
    blocking_key = F.struct("name", *_OBSERVATION_KEY, "num").alias("clue")
    block_members = join_many_to_many(
        observations.table, candidate_ids, ["id"], ["id", *_OBSERVATION_KEY]
    ).select(blocking_key, "id")
    block_leaders = block_members.groupBy("clue").agg(
        F.min("id").alias("leader"), F.count("*").alias("n_ids")
    )
    block_members = materialize(
        join_lookup(block_members, block_leaders.where("n_ids > 1"), ["clue"], ["id"])
    )

    non_leaders = block_members.where("id != leader")
    edges = _verify_candidate_pairs(
        non_leaders.selectExpr("leader as src", "id as dst"), observations
    )
    components = Lookup.of(connected_components(edges).withColumnRenamed("node", "id"))
    cross_group_pairs = _find_cross_group_pairs(
        non_leaders.where("n_ids > 2"), components
    )
    if cross_group_pairs is None:
        return components.table
    edges = edges.union(_verify_candidate_pairs(cross_group_pairs, observations))
    return connected_components(edges).withColumnRenamed("node", "id")


def _merge_linked_observations(
    observations: DataFrame, identities: DataFrame, linked_ids: Lookup
) -> DataFrame:
    """Keep one value per security, date and indicator. Only `linked_ids` need deduplication."""
    dedup_key = ["security_id", "security_name", *_OBSERVATION_KEY]
    identity_lookup = Lookup.of_stored(identities)
    linked_obs, unlinked_obs = (
        join_lookup(
            join_lookup(observations, linked_ids, ["id"], _OBSERVATION_KEY, how),
            identity_lookup,
            ["id"],
            _OBSERVATION_KEY,
        )
        for how in ("left_semi", "left_anti")
    )
    deduplicated = first_by(
        linked_obs, dedup_key, [F.expr(_LATEST_EXPORT_FIRST), "id"], ["num", "id"]
    )
    return deduplicated.union(unlinked_obs.select(*deduplicated.columns))


def _verify_candidate_pairs(candidates: DataFrame, observations: Lookup) -> DataFrame:
    """Return the candidate pairs that agree on more than half of their overlapping observations."""
    pairs = materialize(candidates.distinct())
    dst_obs = join_many_to_many(
        pairs,
        observations.select(*_OBSERVATION_KEY, "num", dst="id"),
        ["dst"],
        ["src", "dst"],
    )
    src_obs = observations.select(*_OBSERVATION_KEY, src="id", other="num")
    return materialize(
        join_lookup(dst_obs, src_obs, ["src", *_OBSERVATION_KEY], ["dst"])
        .groupBy("src", "dst")
        .agg(F.expr("2 * count_if(num = other) > count(*) as is_link"))
        .where("is_link")
        .select("src", "dst")
    )


def _find_cross_group_pairs(
    block_members: DataFrame, components: Lookup
) -> DataFrame | None:
    """Return id pairs from different groups that share a blocking key, or None if there are none.

    Pairs within the same group are never generated.
    """
    members = materialize(
        _with_group(block_members, components).select("clue", "id", "group")
    )
    block_groups = members.select("clue", "group").distinct()
    other_groups = block_groups.withColumnRenamed("group", "other")
    id_group_pairs = Lookup.of(
        join_many_to_many(members, other_groups, ["clue"], ["id"]).where(
            "group < other"
        )
    )
    if id_group_pairs.empty:
        return None
    other_members = members.selectExpr("clue", "group as other", "id as dst")
    pairs = join_many_to_many(other_members, id_group_pairs, ["clue", "other"], ["dst"])
    return pairs.selectExpr("id as src", "dst")


def _with_group(df: DataFrame, components: DataFrame | Lookup) -> DataFrame:
    """Add a `group` column holding each id's component, or the id itself if it is unlinked.

    A component is labelled with one of its own ids, so labels cannot collide.
    """
    joined = join_lookup(df, components, ["id"], df.columns, "left")
    return joined.withColumn("group", F.coalesce("component", "id")).drop("component")


def _resolve_identities(names: DataFrame, components: DataFrame) -> DataFrame:
    """Return each `id` with its latest `exported_at` and its canonical security id and name."""
    grouped = materialize(_with_group(names, components))
    export_age = F.expr(_LATEST_EXPORT_FIRST)
    securities = grouped.groupBy("group").agg(
        F.min_by("id", F.struct(export_age, "id")).alias("security_id"),
        F.min_by(
            "name", F.when(F.isnotnull("name"), F.struct(export_age, "name"))
        ).alias("security_name"),
    )
    latest_exports = grouped.groupBy("group", "id").agg(
        F.max("exported_at").alias("exported_at")
    )
    return join_lookup(latest_exports, securities, ["group"], ["id"]).drop("group")
