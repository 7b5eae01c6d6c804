"""Detect benchmark contamination in training documents by winnowing, using only built-in expressions.

Both sides hash every n-gram of `gram` words and keep the minimum hash in each window of `window`
words. Two texts that share a window therefore share a fingerprint within it (Schleimer, Wilkerson
and Aiken, 2003). After joining on fingerprint, each match is expanded to its candidate windows,
which are compared word for word. The result is exact: there are no false negatives, and hash
collisions cause no false positives.

Each distinct window is indexed once, with an item class identifying the set of items containing it.
Join fan-out therefore does not depend on how many items share a passage.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.documents import doc_key, join_on_doc_key, repeated
from panelspark.operators.columns import with_columns_no_pushdown
from panelspark.operators.joins import Lookup, join_lookup, join_many_to_many
from panelspark.workspace import materialize, materialize_table

DEFAULT_WINDOW_SIZE = 10
DEFAULT_NGRAM_SIZE = 5
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_EXTENSION_COLUMNS = ("doc_key", "part", "n_words", "start", "width")
_WINDOW_SQL = "array_join(slice(words, start + 1, width), ' ') as window"
_SPANS_SQL = """zip_with(
    filter(hit, (word, i) -> not get(hit, i - 1) <=> word - 1),
    filter(hit, (word, i) -> not get(hit, i + 1) <=> word + 1),
    (first, last) -> named_struct('start', first, 'end', last + 1))"""


@dataclass(frozen=True)
class BenchmarkIndex:
    """A searchable index of a benchmark's distinct windows.

    `fingerprints` maps each fingerprint to the `shapes` of its windows: the n-gram's word offset
    (`before`) and the window's `width`. `windows` maps each `window` text to its `item_class`.
    `occurrences` links windows to items. `shortest` maps each n-gram size to its minimum width.
    """

    window: int
    gram: int
    fingerprints: Lookup
    windows: Lookup
    occurrences: DataFrame
    shortest: Mapping[int, int]

    @classmethod
    def of(
        cls,
        benchmark: DataFrame,
        window: int = DEFAULT_WINDOW_SIZE,
        gram: int = DEFAULT_NGRAM_SIZE,
    ) -> Self:
        """Index a table of `item_id` and `text`. An item shorter than `window` forms one window."""
        if not 0 < gram <= window:
            raise ValueError("gram must lie between 1 and window")
        occurrences = materialize(_build_item_windows(benchmark, window, gram))
        # Identify each set of items by two hash sums to avoid collecting the set.
        hashes = [
            F.xxhash64(F.lit(seed), "item_id").cast("decimal(20)") for seed in (1, 2)
        ]
        item_class = F.md5(F.concat_ws(" ", *map(F.sum, hashes))).alias("item_class")
        by_window = occurrences.distinct().groupBy("window", "fingerprint", "shape")
        windows = Lookup.of(by_window.agg(item_class))
        shapes = windows.summarized(
            "fingerprint", F.collect_set("shape").alias("shapes")
        )
        widths = [
            width for (width,) in occurrences.select("shape.width").distinct().collect()
        ]
        min_widths = {
            min(width, gram): width for width in sorted([window, *widths], reverse=True)
        }
        window_lookup = windows.select("window", "item_class")
        return cls(window, gram, shapes, window_lookup, occurrences, min_widths)

    def members(self) -> Lookup:
        """Return the `item_id`s in each `item_class`, using one representative window per class."""
        representatives = self.windows.summarized(
            "item_class", F.min("window").alias("window")
        )
        joined = join_lookup(self.occurrences, representatives, ["window"], ["item_id"])
        return Lookup.of_stored(joined.select("item_class", "item_id").distinct())

    def search(self, docs: DataFrame) -> DataFrame:
        """Return one row per candidate window, with `item_class` set if an item contains it.

        Each input row also emits a sentinel row with a null `start`, to avoid rescanning the input.
        """
        texts = docs.select(doc_key(), F.spark_partition_id().alias("part"), "text")
        is_first = (F.col("gram") == self.gram) & (F.coalesce("at", F.lit(0)) == 0)
        probes = (
            _explode_ngrams(_hash_words(texts), self.shortest)
            .where(is_first | _is_minimizer(self.window - self.gram))
            .withColumns(
                {"is_first": is_first, "n_words": F.size("words").cast("long")}
            )
            .select(
                "doc_key", "part", "n_words", "is_first", "at", "fingerprint", "words"
            )
        )
        if self.fingerprints.small:
            candidates = self._extend(probes).selectExpr(
                *_EXTENSION_COLUMNS, _WINDOW_SQL
            )
        else:
            candidates = _attach_window_text(
                self._extend(materialize_table(probes.drop("words"))), texts
            )
        if not self.windows.small:
            candidates = materialize_table(candidates)
        return join_lookup(
            candidates, self.windows, ["window"], ["doc_key", "start"], "left"
        )

    def _extend(self, probes: DataFrame) -> DataFrame:
        """Expand fingerprint matches into candidate windows with a `start` and `width`."""
        shapes_sql = (
            "explode_outer(if(is_first, array_append(shapes, null), shapes)) as shape"
        )
        return (
            join_lookup(
                probes, self.fingerprints, ["fingerprint"], ["doc_key", "at"], "left"
            )
            .where("is_first or shapes is not null")
            .selectExpr("* except (shapes)", shapes_sql)
            .selectExpr("*", "at - shape.before as start", "shape.width")
            .where("start is null or (start >= 0 and start + width <= n_words)")
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_SIZE,
    gram: int = DEFAULT_NGRAM_SIZE,
    about_items: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each document's `n_words` and its overlap with a benchmark of `item_id` and `text`.

    A word matches if it is part of `window` consecutive words of an item, or of an entire shorter
    item. `n_hit` counts the matched words, `spans` gives their zero-based, end-exclusive ranges,
    and `item_ids` lists the distinct matched items. If given, the `about_items` columns replace
    `item_ids`. They are derived from it once per distinct list, which avoids copying long lists to
    many documents.

    Matching ignores ASCII case and treats ASCII punctuation as a word delimiter. Null and empty
    texts on either side have no words and never match. An item with a null id still matches but is
    not listed. Duplicate rows each get a result, duplicate items have no effect, and either table
    may be empty. A task needs about 100 bytes per word of its longest text.
    """
    index = BenchmarkIndex.of(benchmark, window, gram)
    overlaps = materialize_table(_aggregate_overlaps(index.search(docs)))
    class_sets = overlaps.groupBy("class_set").agg(
        F.any_value("classes").alias("classes")
    )
    exploded = class_sets.select("class_set", F.explode("classes").alias("item_class"))
    members = join_many_to_many(
        exploded, index.members(), ["item_class"], ["class_set", "item_class"]
    )
    about_items = about_items or {"item_ids": F.col("item_ids")}
    items = (
        members.unionByName(class_sets.select("class_set"), allowMissingColumns=True)
        .groupBy("class_set")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .select(
            "class_set", *[column.alias(name) for name, column in about_items.items()]
        )
    )
    result = repeated(
        join_lookup(overlaps, items, ["class_set"], ["doc_key", "part"]), "n_rows"
    )
    return result.selectExpr(
        "doc_key.doc_id",
        "n_words",
        "bigint(size(hit)) as n_hit",
        *about_items,
        f"{_SPANS_SQL} spans",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_SIZE,
    gram: int = DEFAULT_NGRAM_SIZE,
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, preserving all columns."""
    matches = (
        BenchmarkIndex.of(benchmark, window, gram)
        .search(docs)
        .where("item_class is not null")
    )
    return join_on_doc_key(
        docs, matches.select("doc_key").distinct(), "left_anti"
    ).select("doc.*")


def _build_item_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return each item's windows with their rightmost minimum n-gram hash and its offset."""
    items = _hash_words(benchmark.select("item_id", "text"))
    starts = (
        _explode_ngrams(items, dict.fromkeys(range(1, gram + 1), window))
        .withColumn("width", F.least("needed", F.size("words")))
        .where(f"gram = least(width, {gram}) and at + width <= size(words)")
    )
    reversed_hashes = F.expr("reverse(slice(grams, at + 1, width - gram + 1))")
    windows = with_columns_no_pushdown(starts, inside=reversed_hashes)
    offset_sql = "int(size(inside) - array_position(inside, array_min(inside)))"
    return windows.selectExpr(
        "item_id",
        "array_join(slice(words, at + 1, width), ' ') as window",
        "array_min(inside) as fingerprint",
        f"struct({offset_sql} as before, width) as shape",
    )


def _attach_window_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the `window` text to candidates that lack `words`, re-tokenizing only their documents."""
    candidates = materialize_table(candidates.select(*_EXTENSION_COLUMNS))
    join_keys = ["doc_key", "start", "width"]
    matches = candidates.where("start is not null")
    doc_spans = matches.groupBy("doc_key").agg(
        F.collect_set(F.struct("start", "width")).alias("wanted")
    )
    windows = (
        _split_words(join_lookup(texts, doc_spans, ["doc_key"], ["doc_key"]))
        .select("*", F.inline("wanted"))
        .selectExpr(*join_keys, _WINDOW_SQL)
        .distinct()
    )
    return join_lookup(candidates, windows, join_keys, ["doc_key", "part"], "left")


def _aggregate_overlaps(search_results: DataFrame) -> DataFrame:
    """Aggregate `n_rows`, `n_words`, sorted matched word positions (`hit`) and `classes` by `doc_key`.

    Duplicate rows are counted per input partition so that no single task has to re-expand them all.
    """
    spans = F.collect_set(F.when(F.isnotnull("item_class"), F.struct("start", "width")))
    positions = F.transform(
        spans, lambda span: F.sequence(span["start"], span["start"] + span["width"] - 1)
    )
    return (
        search_results.groupBy("doc_key", "part", "n_words")
        .agg(
            F.count_if(F.isnull("start")).alias("n_rows"),
            F.sort_array(F.collect_set("item_class")).alias("classes"),
            F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit"),
        )
        .withColumn("class_set", F.md5(F.array_join("classes", "")))
    )


def _split_words(texts: DataFrame) -> DataFrame:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return with_columns_no_pushdown(
        texts, words=F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    ).drop("text")


def _hash_words(texts: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        _split_words(texts), hashes=F.expr("transform(words, word -> xxhash64(word))")
    )


def _explode_ngrams(texts: DataFrame, min_widths: Mapping[int, int]) -> DataFrame:
    """Emit one row per n-gram size and position `at`, with a null position if the text is too short.

    `min_widths` maps each n-gram size to the shortest match it must detect. Items shorter than an
    n-gram are fingerprinted whole, so each such length adds another size.
    """

    def build_ngram_struct(size: int) -> str:
        hash_sql = " ^ ".join(
            ["head", *[f"shiftleft(hashes[i + {j}], {j})" for j in range(1, size)]]
        )
        heads_sql = f"slice(hashes, 1, greatest(size(hashes) - {size - 1}, 0))"
        ngrams_sql = f"transform({heads_sql}, (head, i) -> {hash_sql})"
        return f"named_struct('gram', {size}, 'needed', {min_widths[size]}, 'grams', {ngrams_sql})"

    ngrams = texts.selectExpr(
        "*", f"inline(array({', '.join(map(build_ngram_struct, min_widths))}))"
    )
    return ngrams.select("*", F.posexplode_outer("grams").alias("at", "fingerprint"))


def _is_minimizer(radius: int) -> Column:
    """Check whether an n-gram hash is the rightmost minimum of some window of `needed` words.

    This holds if the adjacent runs of hashes that are no smaller (on the left) and strictly larger
    (on the right) are together long enough to complete a window.
    """

    def run_length_sql(sign: str, comparison: str) -> str:
        clauses = [
            f"when (get(grams, at {sign} {n + 1}) {comparison} fingerprint) is not true then {n}"
            for n in range(radius)
        ]
        return f"case {' '.join(clauses)} else {radius} end" if clauses else "0"

    return F.expr(
        f"{run_length_sql('-', '>=')} + {run_length_sql('+', '>')} >= needed - gram"
    )
