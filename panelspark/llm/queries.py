"""Queries that run the corpus operators with production parameters on a directory of Parquet tables.

The directory contains `documents`, `pages` and `benchmark`. Files and models produced by a query
are saved in the session's shared directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import (
    decontamination,
    katz,
    language,
    licenses,
    main_text,
    mixing,
    quality,
    simhash,
    token_files,
    warc,
)
from panelspark.session import apply_defaults
from panelspark.workspace import new_folder

BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
TOKENIZER = "byte_bpe_50k.json"
END_TOKEN_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
VECTORED_IO_KEY = "parquet.hadoop.vectored.io.enabled"


def prepare_session(spark: SparkSession) -> None:
    """Apply default settings for text tables without overriding existing session settings.

    Vectored Parquet reads are disabled because each reader thread can retain an off-heap buffer
    as large as a column chunk, which for text columns is nearly an entire row group.
    """
    apply_defaults(spark)
    keys = (VECTORED_IO_KEY, f"spark.hadoop.{VECTORED_IO_KEY}")
    if all(spark.conf.get(key, None) is None for key in keys):
        spark.conf.set(VECTORED_IO_KEY, "false")


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a file or a directory."""
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds `held_out` from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out(folds=4)
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and spans, and summarise exact base phrase matches."""
    scanned_df = licenses.scan_licenses(read_corpus(spark, data_dir))
    base_matches = F.filter(
        "spans", lambda span: (span["edits"] == 0) & span["phrase"].isin(*BASE_PHRASES)
    )
    return scanned_df.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) as n_base",
        "array_min(base.word) as first_word",
        "array_max(base.word) as last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') as base_labels",
        "array_join(labels, ',') as labels",
        "score",
        "to_json(spans) as spans",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and hash the matched item ids."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    item_summary_cols = {
        "n_items": F.expr("bigint(size(item_ids))"),
        "items_sha256": F.expr(
            "sha2(array_join(array_sort(item_ids::array<string>), ','), 256)"
        ),
    }
    contamination_df = decontamination.find_contamination(
        docs, benchmark, about_items=item_summary_cols
    )
    return contamination_df.selectExpr(
        "doc_id", "n_words", "n_hit", *item_summary_cols, "n_hit > 0 as contaminated"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and return it with its character count."""
    extracted_df = main_text.extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) as n_chars"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the record metadata."""
    archive = warc.write_archive(
        read_corpus(spark, data_dir, "pages"), new_folder(spark, "warc")
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return archive.records().select(*columns)


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Katz model, with one of seven folds `held_out` from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out(folds=7)
    model = katz.train_katz_model(docs.where(~held_out), new_folder(spark, "katz"))
    train_tokens = F.lit(model.summary.n_tokens).cast("long").alias("train_tokens")
    return katz.score_documents(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to files, then read them back and return their metadata."""
    return write_tokens(read_corpus(spark, data_dir)).documents(with_ids=False)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression metrics and quality filter result."""
    return quality.assess_quality(read_corpus(spark, data_dir))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group id."""
    return simhash.find_near_duplicates(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') as fingerprint",
        "component_id",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, and its source's target."""
    doc_sizes_df = mixing.measure_documents(read_corpus(spark, data_dir))
    return mixing.count_copies(
        doc_sizes_df, plan_training_mix(doc_sizes_df)
    ).selectExpr("doc_id", "size", "source_size", "target", "size * copies as taken")


def plan_training_mix(doc_sizes_df: DataFrame) -> DataFrame:
    """Plan the training mix using the production weights and budget."""
    weights = mixing.assign_cyclic_weights(doc_sizes_df, SOURCE_WEIGHTS)
    return mixing.plan_mix(doc_sizes_df, weights, [MIX_BUDGET], MAX_EPOCHS)


def write_tokens(docs: DataFrame) -> token_files.TokenFiles:
    """Write token files using the production tokenizer and end token id."""
    output_dir = new_folder(docs.sparkSession, "tokens")
    tokenizer_path = token_files.resolve_tokenizer_path(TOKENIZER)
    return token_files.write_token_files(docs, output_dir, tokenizer_path, END_TOKEN_ID)


def _is_held_out(folds: int) -> Column:
    """Flag documents in the held-out fold. Documents with a null id are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return fold.eqNullSafe(2).alias("held_out")
