"""Small corpora. All prose here is made up for the tests from random syllables."""

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.batches import spark_to_arrow_schema, to_record_batch
from panelspark.llm.sql import load_sql
from tests.support.compare import to_tuples

SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st ou wh ing ly".split()

# The operators' internal and output column names, added as unrelated columns to test for collisions.
CONFLICTING_COLUMNS = (
    *"""doc doc_key text_hash report kept score found labels fingerprint component_id leader words
    hashes hit at n_words size draw pool copies target held_out block shard host cohort page digest
    payload start n_tokens count known _salt _ways""".split(),
    "a.b",
)


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate sentences and lines of synthetic words."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([*" " * 12, ", ", ". ", ".\n"]) for word in words
    ).strip()


# Null, empty, blank and very long texts, duplicate rows, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f"),
    (903, generate_text(903, 30_000)),
    (904, generate_text(904, 80)),
    (904, generate_text(904, 80)),
    (904, generate_text(905, 70)),
    (None, generate_text(906, 60)),
    (None, None),
    (907, "É Ünï cödé　漢字 😀\x1c\x85 \x00 İK"),
    (-(2**63), "one"),
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`, with an extra column for each of `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame(
        pa.table(to_record_batch(list(rows), spark_to_arrow_schema(schema))), schema
    )
    return df.selectExpr("*", *[f"'other' as `{name}`" for name in CONFLICTING_COLUMNS])


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and optionally language and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return table(
        spark, "doc_id long, text string, lang string, source string", padded_rows
    )


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a pages DataFrame from tuples of ID, URL and HTML."""
    return table(spark, "page_id long, url string, html string", rows)


def run_reference_query(query_name: str, data_dir: str) -> list[tuple]:
    """Run a query's reference SQL on the sample tables in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for view in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        return to_tuples(pa.table(connection.sql(load_sql(query_name))))
