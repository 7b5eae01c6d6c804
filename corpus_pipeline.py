"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and encode.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the Parquet tables,
and processes the full output of the previous stage. All but the last return rows of `docs` with
the input columns preserved, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm import decontamination, mixing, quality, queries, simhash
from panelspark.workspace import save_table, scratch_folder, temporary_stages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    queries.prepare_session(spark)
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group, also removing duplicate rows."""
    queries.prepare_session(spark)
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Texts with no words are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_corpus(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so that every source, including null, meets its target."""
    queries.prepare_session(spark)
    return mixing.apply_mix(
        docs, queries.plan_training_mix(mixing.measure_documents(docs))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of every row, including duplicates, and return their file locations."""
    queries.prepare_session(spark)
    return queries.write_tokens(docs).documents(with_ids=False)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, storing intermediate results as temporary Parquet tables."""
    docs = queries.read_corpus(spark, sf_dir)
    *filters, (_, encode) = STAGES
    with scratch_folder(spark) as folder:
        for name, stage in filters:
            with temporary_stages(spark):
                docs = save_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
        return encode(spark, docs, sf_dir)
