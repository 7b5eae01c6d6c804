"""Group rare spelling variants of a word under its canonical form.

Skipping one code point splits a word into a prefix and a suffix, encoded as a pair of node ids: one
in the vocabulary's trie and one in the trie of reversed words. Two words share such a pair if and
only if they differ only in that code point. A word split without skipping shares its pair with the
words that insert a code point there. No string comparison or candidate verification is needed.

Words that share a node pair differ in one code point, so group size is bounded by the alphabet
regardless of the corpus. Each group is aggregated directly, without generating word pairs.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.tries import assign_trie_node_ids
from panelspark.operators.columns import with_columns_no_pushdown
from panelspark.operators.joins import Lookup, join_lookup
from panelspark.session import get_task_count
from panelspark.workspace import materialize_table, materialize_with_metrics

LETTERS = r"A-Za-z\u00C0-\u00FF"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10
CODE_POINTS_PER_TASK = 1_000_000


def group_spelling_variants(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: int = DOMINANCE_RATIO,
    letters: str = LETTERS,
) -> DataFrame:
    """Return one row per `word` with at least `min_length` code points and `min_count` occurrences.

    Words are maximal runs of `letters`, a regex character class, with A to Z lowercased. See
    `link_variants` for the output columns. Null and empty texts have no words, duplicate rows are
    all counted, and empty input returns no rows. Time and memory are linear in text length and word
    length. Counts are partially aggregated before the shuffle, so frequent words do not become hot
    keys.
    """
    if min_length < 1:
        raise ValueError("a word has at least one code point")
    runs = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}"), 0)
    word = F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")
    counts = (
        docs.select(F.explode(runs).alias("run"))
        .groupBy(word)
        .agg(F.count("*").alias("n"))
    )
    return link_variants(counts.where(F.col("n") >= min_count), dominance)


def link_variants(counts: DataFrame, dominance: int = DOMINANCE_RATIO) -> DataFrame:
    """Add `form`, `root`, `n_near` and `form_n` to distinct, non-empty `word`s with counts `n`.

    `n_near` counts the words at edit distance 1 (one code point inserted, deleted or substituted).
    The most frequent of them, with ties going to the first in sort order, is the word's `form` if
    its count `form_n` is at least `dominance` times `n`; otherwise both are null. `root` is the
    last word in the chain of forms.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its variants")
    vocabulary, (n_words, n_code_points) = materialize_with_metrics(
        counts.select("word", "n"),
        F.count("*"),
        F.sum(F.length("word")),
        store=materialize_table,
    )
    words = materialize_table(
        assign_trie_node_ids(vocabulary, F.col("word"), "forward", n_words)
    )
    paths = assign_trie_node_ids(words, F.reverse("word"), "backward", n_words)
    n_tasks = max(
        get_task_count(counts.sparkSession), n_code_points // CODE_POINTS_PER_TASK
    )
    neighbors = _aggregate_near_words(
        _build_node_pairs(paths).repartition(n_tasks, "prefix", "suffix"), dominance
    )
    linked = materialize_table(
        words.drop("forward").join(neighbors.hint("merge"), "id", "left")
    )
    return join_lookup(
        linked, _resolve_root_forms(linked), ["form_id"], ["id"], "left"
    ).selectExpr(
        "word",
        "form",
        "nvl(root, word) as root",
        "n",
        "zeroifnull(n_near) as n_near",
        "form_n",
    )


def _build_node_pairs(paths: DataFrame) -> DataFrame:
    """Explode each word into `prefix` and `suffix` node pairs that skip zero or one code point.

    Only split positions covered by both trie paths can match another word. Deleting either letter
    of a doubled letter gives the same word, so `shortens` is set only for the first.
    """
    split_words = with_columns_no_pushdown(
        paths, points=F.split("word", ""), length=F.length("word")
    )
    with_skips = split_words.selectExpr("*", "explode(array(0, 1)) as skipped")
    first = "greatest(length - skipped - size(backward) + 1, 0)"
    last = "least(length - skipped, size(forward) - 1)"
    positions_expr = (
        f"explode(if({first} <= {last}, sequence({first}, {last}), null)) as at"
    )
    return with_skips.selectExpr("*", positions_expr).selectExpr(
        "forward[at] as prefix",
        "backward[length - skipped - at] as suffix",
        "id",
        "n",
        "skipped = 1 as skips",
        "skipped = 1 and not get(points, at) <=> get(points, at - 1) as shortens",
    )


def _aggregate_near_words(pairs: DataFrame, dominance: int) -> DataFrame:
    """Return `n_near` per `id` with neighbours, plus `form_id` and `form_n` of any dominant one.

    Words that share a node pair are all within edit distance 1 of each other. A word that is itself
    the most frequent has no dominant form.
    """
    pair_window = Window.partitionBy("prefix", "suffix")
    matches = pairs.withColumns(
        {
            "n_words": F.count("*").over(pair_window),
            "n_skipping": F.count_if("skips").over(pair_window),
            "n_shortening": F.count_if("shortens").over(pair_window),
            "best": F.max(F.struct("n", (-F.col("id")).alias("earliness"))).over(
                pair_window
            ),
        }
    ).where("n_words > 1")
    n_near = "if(skips, n_skipping - 1 + if(shortens, n_words - n_skipping, 0), n_shortening)"
    dominant_form = F.when(F.col("best.n") >= dominance * F.col("n"), F.col("best"))
    return (
        matches.groupBy("id")
        .agg(F.sum(F.expr(n_near)).alias("n_near"), F.max(dominant_form).alias("form"))
        .selectExpr("id", "n_near", "-form.earliness as form_id", "form.n as form_n")
    )


def _resolve_root_forms(linked: DataFrame) -> Lookup:
    """Build a lookup from `form_id` to its `form` and `root` using pointer jumping.

    Counts grow geometrically along a chain of forms, so chains are short. Each pass halves them.
    """
    form_ids = linked.select(F.col("form_id").alias("id")).dropna().distinct()
    forms = linked.join(form_ids.hint("merge"), "id").selectExpr(
        "id as form_id", "word as form", "word as root", "form_id as next_id"
    )
    while True:
        forms, (n_unresolved,) = materialize_with_metrics(forms, F.count("next_id"))
        if not n_unresolved:
            return Lookup.of_stored(forms.drop("next_id"))
        parents = forms.selectExpr(
            "form_id as next_id", "root as next_root", "next_id as after_next"
        )
        joined = join_lookup(
            forms, Lookup.of_stored(parents), ["next_id"], ["form_id"], "left"
        )
        forms = joined.selectExpr(
            "form_id",
            "form",
            "coalesce(next_root, root) as root",
            "after_next as next_id",
        )
