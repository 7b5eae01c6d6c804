"""Extract the main text of web pages by wrapper induction.

Each page is parsed once, in its input partition. Each distinct layout of a host is aligned with the
host's most common layout, which assigns every node a slot. Spark then counts, per host, how many
distinct articles contain each text and how much unique text they contribute to each slot. These
counts form the wrapper: constant nodes are template, and the most variable slot is the content.

The aggregation shuffles only hashes and numbers, on keys much finer-grained than the host, so it
scales to hosts of any size. Texts are written once and never shuffled: the selected block indices
are grouped by file, and the blocks are read directly from that file.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from panelspark.llm.batches import map_rows, encode_utf8
from panelspark.llm.content import (
    OCCURRENCE_SCALE,
    MIN_PROSE_CHARS,
    TextBlock,
    SlotStats,
    select_content_blocks,
)
from panelspark.llm.dom import (
    LANDMARK_TAGS,
    Page,
    parse_html,
    deserialize_layout,
    serialize_layout,
)
from panelspark.llm.furniture import DECLARED, HEADER
from panelspark.llm.tree_matching import align
from panelspark.operators.joins import Lookup, join_lookup, repartition_across_cores
from panelspark.operators.merge import first_by, union_sheets
from panelspark.session import get_task_count
from panelspark.sources.paths import to_arrow_uri
from panelspark.workspace import materialize, materialize_table, new_stage_path

OPENING_WORDS = 5
PAGES_PER_BATCH = 256

_DIGIT_RE = re.compile("[0-9]")
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
)
_PARSED_SCHEMA = """page_id long, url string, host long, layout_id binary, layout string, story long,
    n_chars long, digest long, parts array<int>, sizes array<int>, keys array<long>,
    texts array<string>, part_sizes array<long>"""
_ARTICLE_SCHEMA = "page_id long, url string, text string, n_template long"
_SHORTEST_FIRST_ORDER = ("n_chars", "digest", "row")
# Cap the pages per file, because a single task loads all of a file's block selections.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "maxRecordsPerFile": 100_000,
}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and template block count (`n_template`).

    The text contains the article's blocks in page order, one per line, with character references
    decoded and whitespace collapsed. A line break ends a block. The text is empty if the HTML is
    null, empty or has no article. Pages whose URL has no host are grouped as a single host.

    Pages with the same headings and opening words are treated as one article, and only the shortest
    is counted. Duplicates and near-duplicates therefore cannot make a text look like template, but
    each still gets an output row. Results are independent of ids and partitioning, and empty input
    returns no rows. Task memory is about ten times the largest page, regardless of nesting depth.
    """
    folder = new_stage_path(pages.sparkSession)
    parsed = _parse_pages(pages, folder)
    deduplicated = first_by(
        parsed, ["host", "story"], _SHORTEST_FIRST_ORDER, ["row", "layout_id"]
    )
    articles = Lookup.of(
        deduplicated.select("row", "layout_id", F.lit(True).alias("is_counted"))
    )
    layouts = Lookup.of(_align_layouts(parsed, articles.table))

    page_metadata = parsed.select(
        "row", "host", "layout_id", "parts", "sizes", "keys", "part_sizes"
    )
    page_metadata = page_metadata.join(
        articles.select("row", "is_counted").hinted(), "row", "left"
    )
    blocks = _assign_block_slots(page_metadata, layouts)
    repeated_blocks = materialize_table(
        join_lookup(blocks, _find_repeated_texts(page_metadata), ["key"], ["row"])
    )
    wrappers = _build_wrappers(
        layouts.table, _aggregate_slot_stats(layouts.table, blocks, repeated_blocks)
    )
    selections = _apply_wrappers(parsed, wrappers, repeated_blocks)
    return _extract_articles(selections, folder, len(parsed.inputFiles()))


def _parse_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Stage parsed layouts and blocks in Parquet and return them with a unique `row` and `file` name."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))
    input_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.shiftrightunsigned(F.xxhash64(host), 1).alias("host"),
        encode_utf8("html").alias("html"),
    )
    parsed = map_rows(input_df, _parse, _PARSED_SCHEMA).withColumn(
        "row", F.monotonically_increasing_id()
    )
    parsed.write.options(**_WRITE_OPTIONS).parquet(folder)
    staged = pages.sparkSession.read.schema(parsed.schema).parquet(folder)
    return staged.withColumn("file", F.col("_metadata.file_name"))


def _align_layouts(parsed: DataFrame, articles: DataFrame) -> DataFrame:
    """Return each distinct `layout` per host with its aligned `slots` and `n_articles`."""
    layouts = materialize(
        union_sheets([parsed.select("layout_id", "host", "layout"), articles])
        .groupBy("layout_id")
        .agg(
            *map(
                F.expr,
                ["max(host) host", "max(layout) layout", "count(row) n_articles"],
            )
        )
    )
    reference_layouts = first_by(
        layouts, ["host"], [-F.col("n_articles"), "layout_id"], ["layout"]
    )
    layout_pairs = join_lookup(
        layouts, reference_layouts.toDF("host", "model"), ["host"], ["layout_id"]
    )
    return map_rows(
        repartition_across_cores(layout_pairs, "layout_id").select(
            "layout_id", "n_articles", "layout", "model", "host"
        ),
        _align_layout_rows,
        "layout_id binary, n_articles long, layout string, slots array<long>",
    )


def _assign_block_slots(page_metadata: DataFrame, layouts: Lookup) -> DataFrame:
    """Return one row per block with its `slot` and its `share` of the page's text in that slot."""
    aligned = join_lookup(
        page_metadata, layouts.select("layout_id", "slots"), ["layout_id"], ["row"]
    )
    return aligned.select("*", F.posexplode("keys").alias("place", "key")).selectExpr(
        "row",
        "is_counted",
        "host",
        "place",
        "key",
        "slots[parts[place]] as slot",
        "sizes[place] as size",
        f"{OCCURRENCE_SCALE}L * sizes[place] div part_sizes[parts[place]] as share",
    )


def _find_repeated_texts(page_metadata: DataFrame) -> DataFrame:
    """Return the `key` and `n_articles` of each text that appears in multiple articles of a host."""
    keys = page_metadata.where("is_counted").select(
        F.explode(F.array_distinct("keys")).alias("key")
    )
    return (
        keys.groupBy("key")
        .agg(F.count("*").alias("n_articles"))
        .where("n_articles > 1")
    )


def _aggregate_slot_stats(
    layouts: DataFrame, blocks: DataFrame, repeated_blocks: DataFrame
) -> DataFrame:
    """Aggregate the `SlotStats` fields per slot. A host's root slot uses the host hash as its id."""
    slots_expr = "explode(array(slot, host)) as slot"
    partial_stats = [
        layouts.selectExpr("explode(slots) as slot", "n_articles"),
        blocks.where("is_counted").selectExpr(
            slots_expr,
            "1 as n_blocks",
            "size as n_chars",
            "size as n_own",
            "share as own",
        ),
        repeated_blocks.where("is_counted").selectExpr(
            slots_expr,
            "-size as n_own",
            "-share as own",
            "2 * share div n_articles as repeated",
        ),
    ]
    totals = F.array(*[F.zeroifnull(F.try_sum(name)) for name in SlotStats._fields])
    return union_sheets(partial_stats).groupBy("slot").agg(totals.alias("totals"))


def _build_wrappers(layouts: DataFrame, slot_totals: DataFrame) -> DataFrame:
    """Return each `layout` with the slot `totals` of its parts, in part order."""
    parts = layouts.select("layout_id", F.posexplode("slots").alias("part", "slot"))
    ordered_totals = F.sort_array(F.collect_list(F.struct("part", "totals")))[
        "totals"
    ].alias("totals")
    totals = join_lookup(parts, slot_totals, ["slot"], ["layout_id"]).groupBy(
        "layout_id"
    )
    trees = layouts.select("layout_id", "layout")
    return totals.agg(ordered_totals).join(trees.hint("merge"), "layout_id")


def _apply_wrappers(
    parsed: DataFrame, wrappers: DataFrame, repeated_blocks: DataFrame
) -> DataFrame:
    """Return the indices (`places`) of the article's blocks for each `file` and `row`."""
    repeats = repeated_blocks.groupBy("row").agg(
        F.expr("collect_list(array(place, n_articles)) repeats")
    )
    page_metadata = parsed.select("file", "row", "layout_id", "parts", "sizes")
    with_wrappers = repartition_across_cores(
        join_lookup(page_metadata, wrappers, ["layout_id"], ["row"]), "row"
    )
    with_repeats = with_wrappers.join(repeats.hint("merge"), "row", "left")
    return map_rows(
        with_repeats.select(
            "file", "row", "layout", "totals", "parts", "sizes", "repeats"
        ),
        _select_page_blocks,
        "file string, row long, places array<int>, n_template long",
    )


def _extract_articles(selections: DataFrame, folder: str, n_files: int) -> DataFrame:
    """Group block selections by staged file and read each file's texts directly in one task."""
    uri = to_arrow_uri(selections.sparkSession, folder)

    def extract_from_file(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        with pq.ParquetFile(
            f"{base_path}/{key[0].as_py()}", filesystem=filesystem
        ) as file:
            yield from _concat_selected_blocks(
                file, pa.concat_batches(batches).sort_by("row")
            )

    n_partitions = max(get_task_count(selections.sparkSession), n_files)
    return (
        selections.repartition(n_partitions, "file")
        .groupBy("file")
        .applyInArrow(extract_from_file, _ARTICLE_SCHEMA)
    )


def _parse(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Parse each page, keying its blocks by a hash of the host, ancestor tags and text.

    Keys exclude position, so a template block is still recognised after a variable-length list.
    """
    for page_id, url, host, html in rows:
        page = parse_html(html.decode("utf-8-sig", "replace"))
        path_hashes = [host]
        for part in page.parts[1:]:
            path_hashes.append(
                _hash_texts([part.tag, part.mark], path_hashes[part.parent])
            )
        keys = [
            _hash_texts([text], path_hashes[part])
            for part, text in zip(page.leaves, page.texts)
        ]
        layout = serialize_layout(page.parts)
        sizes = list(map(len, page.texts))
        layout_fields = xxh3_128_digest(layout.encode(), host), layout
        dedup_fields = (
            _hash_texts(_get_article_signature(page)),
            sum(sizes),
            _hash_texts([layout, repr(page.leaves), *page.texts]),
        )
        part_sizes = [0] * len(page.parts)
        for leaf, size in zip(page.leaves, sizes):
            part_sizes[leaf] += size
        yield page_id, url, host, *layout_fields, *dedup_fields, page.leaves, sizes, keys, page.texts, part_sizes


def _get_article_signature(page: Page) -> list[str]:
    """Return the signature used to deduplicate versions of the same article.

    It consists of the title, the main headings and the first words of the longest paragraph series.
    Pages without such headings use the title and their blocks instead, excluding short blocks that
    contain digits, such as dates and counters.
    """
    is_boilerplate = [False]
    for part in page.parts[1:]:
        is_marked = (
            part.mark in (HEADER, DECLARED)
            and page.parts[part.parent].tag not in LANDMARK_TAGS
        )
        is_boilerplate.append(
            part.tag not in LANDMARK_TAGS and (is_marked or is_boilerplate[part.parent])
        )
    blocks = [
        (leaf, text)
        for leaf, text in zip(page.leaves, page.texts)
        if not is_boilerplate[leaf]
    ]
    parent_tags = [page.parts[part.parent].tag for part in page.parts]
    headings = [text for leaf, text in blocks if parent_tags[leaf] in ("h1", "h2")]
    if not headings:
        stable_texts = [
            block
            for _, block in blocks
            if len(block) >= MIN_PROSE_CHARS or not _DIGIT_RE.search(block)
        ]
        return [page.title, *stable_texts]
    paragraphs_by_leaf = defaultdict(list)
    for leaf, text in blocks:
        if len(text) >= MIN_PROSE_CHARS:
            paragraphs_by_leaf[leaf].append(text)
    first_paragraph, *_ = max(paragraphs_by_leaf.values(), key=len, default=[""])
    return [
        page.title,
        *headings,
        *first_paragraph.split(" ", OPENING_WORDS)[:OPENING_WORDS],
    ]


def _hash_texts(texts: Sequence[str], seed: int = 0) -> int:
    return xxh3_64_intdigest("\n".join(texts).encode(), seed) >> 1


def _align_layout_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    for *row, layout, reference_layout, host in rows:
        yield *row, layout, align(
            deserialize_layout(layout), deserialize_layout(reference_layout), host
        )


def _select_page_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    for *row, layout, totals, parts, sizes, repeats in rows:
        n_articles = [1] * len(parts)
        for block_index, article_count in repeats or ():
            n_articles[block_index] = article_count
        blocks = list(map(TextBlock, count(), parts, sizes, n_articles))
        yield *row, *select_content_blocks(
            deserialize_layout(layout), list(map(SlotStats._make, totals)), blocks
        )


def _concat_selected_blocks(
    file: pq.ParquetFile, selections: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    columns = ["row", "page_id", "url", "texts"]
    for pages in file.iter_batches(PAGES_PER_BATCH, columns=columns, use_threads=False):
        batch_selections = selections.take(
            np.searchsorted(selections["row"], pages["row"])
        )
        texts = pages["texts"]
        block_indices = batch_selections["places"]
        flat_indices = pc.add(
            texts.offsets.take(block_indices.value_parent_indices()),
            block_indices.flatten(),
        )
        blocks = pa.ListArray.from_arrays(
            block_indices.offsets, texts.values.take(flat_indices)
        )
        yield (
            pages.select(["page_id", "url"])
            .append_column("text", pc.binary_join(blocks, "\n"))
            .append_column("n_template", batch_selections["n_template"])
        )
