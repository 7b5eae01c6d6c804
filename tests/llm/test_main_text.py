"""Tests for main text extraction. All sites, articles and reader comments are synthetic."""

import html
import re
from functools import cache
from itertools import product
from random import Random

import pytest

from panelspark.llm.dom import parse_html
from panelspark.llm.main_text import extract_main_text
from panelspark.llm.queries import html_extraction, read_corpus
from panelspark.llm.tree_matching import TreeMatcher, align, match_children
from tests.llm.corpus import pages, generate_text
from tests.support.compare import assert_same_rows, to_tuples

LEGAL_TEXT = " ".join(generate_text(-1, 300).split())
MENU_HTML = "<a href=/>Home</a> <a href=/news>News</a>"

# Layouts with and without semantic hints in their markup.
LAYOUTS = {
    "plain": """<div>{menu}</div><div><p>{legal}</p></div><div><h1>{title}</h1>{body}
        <div>Subscribe to us</div></div><div>Page {n}</div>""",
    "obfuscated": """<div class=q1>{menu}</div><div class=zx><h1>{title}</h1><div class=kk>{body}
        <p class=jj>{advert}</p><p>Reprinting is not allowed.</p></div>
        <div class=yy>{comments}</div>
        </div><div class=ww><p>{legal}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><p>{advert}
        <tr><td>{legal}</table>""",
    "sections": """<div id=a>{legal}</div><div id=b><h1>{title}</h1>{sections}</div>
        <div>{advert}</div>""",
    "divs": """<div id=a>{legal}</div><div id=b><h1>{title}</h1>{divs}</div><div>{advert}</div>""",
    "split": """<div><div>{menu}</div><div><h1>{title}</h1>{first_half}</div><div>{advert}</div>
        <div>{second_half}</div><div><h3>Comments</h3>{comments}</div></div>""",
    "lead": """<div><h1>{title}</h1><div class=a>{lead}</div><div class=b>{rest}</div></div>""",
    "misnamed": """<nav>{menu}</nav><h1>{title}</h1><div class="no-sidebar">{body}</div>""",
    "semantic": """<header><h1>The site</h1></header><nav>{menu}</nav>
        <form class="has-sidebar"><main>
        <article><header><h1>{title}</h1><p>By writer {n}</header>{body}
        <div class="adSlot">{n}</div>
        <footer>Tags {n}</footer></article>
        <section id=comments><article>{comments}</article></section>
        </main><aside>{legal}</aside></form><div role=alert>Cookies</div>""",
}
# Layouts with misleading markup.
LAYOUTS |= {
    "has-comments": """<main><article class="post has-comments"><h1>{title}</h1>{body}
        </article></main>""",
    "tag-social": '<main><article class="post tag-social"><h2>{title}</h2>{body}</article></main>',
    "has-sidebar": """<main><div class=has-sidebar><div><h1>{title}</h1>{body}</div>
        <div class=sidebar>{comments}</div></div></main>""",
    "share-enabled": """<article><h1>{title}</h1>
        <div class="entry-content share-enabled">{body}</div>
        <div class=share-buttons>Shared {n} times</div></article>""",
    "social-history": """<article><h1>{title}</h1>{first_half}
        <section class=social-history>{second_half}</section></article>""",
    "widget": """<h1>{title}</h1><div class=widget>{body}</div><div class=widget>{advert}</div>""",
    "named-wrapper": '<div class="post comments"><h1>{title}</h1>{body}</div><div>{legal}</div>',
    "header-lead": """<article><header><h1>{title}</h1>{lead}<p class=by>By {n}</header>
        {rest}</article>""",
    "inline-advert": """<article><h1>{title}</h1>{lead}<span class=advert>Buy <span>{n}</span> now
        </span>{rest}<a class=ad href=/><div>{advert}</div></a></article>""",
    "site-name": """<div><h1>The site</h1><p>{legal}</div><div><h2>{title}</h2>{body}</div>""",
    "small-title": """<h1>The site</h1><div>{legal}</div><h3>{title}</h3><div>{body}</div>""",
    "named-body": '<article><h1>{title}</h1><div class="content social">{body}</div></article>',
    "form": "<form><div>{menu}</div><div><h2>{title}</h2>{body}</div></form>",
    "inner-notice": "<article><h1>{title}</h1><p>{legal}</p>{body}</article>",
    "teaser": "<aside><article><h1>Next {n}</h1><p>{advert}</aside><div><h1>{title}</h1>{body}",
    "deep": "<div>" * 1500
    + """<form>Sign in {n}</form><article><h1>{title}</h1>{body}</article><aside>{advert}</aside>
        <div class=comments>{comments}</div><footer>Page {n}</footer>""",
}
# Layouts with reader comments inside the article or with similarly named columns.
LAYOUTS |= {
    "element-names": """<article class=story><h1>{title}</h1><div class=story__body>{body}</div>
        <div class=story__comments>{comments}</div><div class=story__share>Shared {n} times</div>
        </article>""",
    "modifier-names": """<article><h1>{title}</h1>{first_half}
        <div class="text--social js-share-target">{second_half}</div></article>""",
    "prefixed": "<article><h1>{title}</h1>{body}<div class=js-comments>{comments}</div></article>",
    "labelled": "<article><h1>{title}</h1>{body}<section aria-label=Comments>{comments}</article>",
    "microdata": """<article><h1>{title}</h1><div itemprop=articleBody>{body}</div>
        <div itemprop=comment>{comments}</div></article>""",
    "announced": "<article><h1>{title}</h1>{body}<div><h3>{n} Comments</h3>{comments}</article>",
    "announced-bare": "<article><h1>{title}</h1>{body}<h2>Reader comments</h2>{comments}</article>",
    "grid": """<div><h1>{title}</h1></div><div class=row><div class=col-md-8>{body}</div>
        <div class=col-md-4><p>{advert}</p><p>{legal}</p></div></div>""",
}


def article(seed: int) -> list[str]:
    """Generate an article as a title followed by its paragraphs."""
    lengths = [5, *[25 + seed % 7] * (1 + seed % 9)]
    return [
        " ".join(generate_text(100 * seed + i, n).split())
        for i, n in enumerate(lengths)
    ]


def render_page(layout: str, page_number: int, blocks: list[str]) -> str:
    title, *paragraphs = blocks
    html_paragraphs = [f"<p>{text}</p>" for text in paragraphs]
    midpoint = len(paragraphs) // 2
    comments = [
        f"<div><b>Reader {i}</b><p>{generate_text(-9 * page_number - i, 30)}</p></div>"
        for i in range(page_number % 9)
    ]
    return LAYOUTS[layout].format(
        n=page_number,
        title=title,
        body="".join(html_paragraphs),
        first_half="".join(html_paragraphs[:midpoint]),
        second_half="".join(html_paragraphs[midpoint:]),
        lead=html_paragraphs[0],
        rest="".join(html_paragraphs[1:]),
        sections="".join(f"<section><p>{text}</p></section>" for text in paragraphs),
        divs="".join(f"<div>{text}</div>" for text in paragraphs),
        comments="".join(comments),
        advert=generate_text(-2 - page_number % 3, 12),
        legal=LEGAL_TEXT,
        menu=MENU_HTML,
    )


def parse_blocks(markup: str) -> list[str]:
    return parse_html(markup).texts


def run_extraction(
    spark, cases: list[tuple[str, str, list[str]]]
) -> list[tuple[str, list, list]]:
    """Extract text blocks from (host, markup, expected) cases; return (host, actual, expected)."""
    rows = [
        (n, f"https://{host}.example/{n}", markup)
        for n, (host, markup, _) in enumerate(cases)
    ]
    extracted = sorted(
        to_tuples(extract_main_text(pages(spark, rows)), ["page_id", "text"])
    )
    assert [n for n, _ in extracted] == list(range(len(cases)))
    return [(cases[n][0], text.splitlines(), cases[n][2]) for n, text in extracted]


def test_parser_splits_visible_text_into_blocks():
    markup = """<title>t</title><style>p{}</style><script>a="</p>"</script><!-- c --><![odd]>
        <p>One  &amp;\n t<b>w</b>o<script>x</script>&#33;&nbsp;<p><b>three<br>four
        <ul><li>five<li>six</ul><p hidden>no<p>a < b<span style="display: none">no</span></div>"""
    assert parse_blocks(markup) == [
        "One & two!",
        "three",
        "four",
        "five",
        "six",
        "a < b",
    ]
    assert parse_blocks("<div>x" * 3000) == ["x"] * 3000
    assert parse_blocks(f"a&#{'9' * 5000};b") == ["a\ufffdb"]


def test_tree_matching_preserves_order_and_ancestry():
    a = "<div><table></table><main><p></p><ul></ul></main><center></center><details></details>"
    b = "<div><center></center><main><ul></ul></main><section><table></section><details></details>"
    matcher = TreeMatcher()
    (_, shapes_a), (_, shapes_b) = (
        matcher.add(parse_html(markup).parts) for markup in (a, b)
    )
    assert matcher.weight(shapes_a[1], shapes_b[1]) == len(
        ["div", "main", "ul", "details"]
    )


def test_tree_matching_agrees_with_recursive_reference():
    rng = Random(1)

    def generate_tree(depth: int) -> tuple:
        children = [
            generate_tree(depth - 1) for _ in range(rng.randint(0, 4) if depth else 0)
        ]
        return rng.choice(["div", "div", "section"]), *children

    def render_tree(tag: str, *children: tuple) -> str:
        return f"<{tag}>{''.join(render_tree(*child) for child in children)}</{tag}>"

    @cache
    def reference_weight(left: tuple, right: tuple) -> int:
        if not left or not right:
            return 0
        a, b = left[0], right[0]
        paired_weight = (a[0] == b[0]) * (
            1 + reference_weight(a[1:], b[1:])
        ) + reference_weight(left[1:], right[1:])
        return max(
            paired_weight,
            reference_weight(left[1:], right),
            reference_weight(left, right[1:]),
        )

    matcher = TreeMatcher()
    trees = [generate_tree(3) for _ in range(25)]
    shapes = {
        tree: matcher.add(parse_html(render_tree(*tree)).parts)[1][1] for tree in trees
    }
    for a, b in product(trees, trees):
        assert matcher.weight(shapes[a], shapes[b]) == reference_weight((a,), (b,))


def test_align_finds_match_after_many_unmatched_siblings():
    page = parse_html("<main>story</main><center>end</center>")
    template = parse_html(
        "<div>box</div>" * 200 + "<main>story</main><section>end</section>"
    )
    page_slot, template_slot = (
        align(dom.parts, template.parts, 0)[dom.leaves[dom.texts.index("story")]]
        for dom in (page, template)
    )
    assert page_slot == template_slot


@pytest.mark.parametrize("cells_at_once", [1, 1000, 1 << 20])
def test_match_children_maximises_weight_for_long_child_lists(
    monkeypatch, cells_at_once
):
    monkeypatch.setattr("panelspark.llm.tree_matching.CELLS_AT_ONCE", cells_at_once)

    def pair_weight(a: int, b: int) -> int:
        return (a % 3 == b % 3) * (1 + min(a, b))

    for seed in range(5):
        left, right = (Random(seed + n).choices(range(12), k=n) for n in (130, 170))
        row = [0] * (len(right) + 1)
        for left_child in left:
            prev_row, row = row, [0]
            for j, right_child in enumerate(right):
                row.append(
                    max(
                        row[j],
                        prev_row[j + 1],
                        prev_row[j] + pair_weight(left_child, right_child),
                    )
                )
        pairs = sorted(match_children(left, right, pair_weight))
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
        assert sum(pair_weight(left[i], right[j]) for i, j in pairs) == row[-1]


def test_optional_element_does_not_shift_slots():
    without_banner = parse_html("<div><p>menu</div><div><h1>a</h1><p>b</div>")
    with_banner = parse_html(
        "<div><p>menu</div><div>banner</div><div><h1>c</h1><p>d<p>e</div>"
    )
    for template in (without_banner, with_banner):
        slots = {
            text: align(page.parts, template.parts, 0)[leaf]
            for page in (without_banner, with_banner)
            for leaf, text in zip(page.leaves, page.texts)
        }
        assert slots["a"] == slots["c"] and slots["b"] == slots["d"] == slots["e"]
        assert len({slots[text] for text in ("menu", "banner", "a", "b")}) == 4


def test_containers_of_very_wide_page_get_distinct_slots():
    fragments = ["<div>a</div>", "<div><p>b</div>", "<section>c</section>"]
    page, template = (
        parse_html("".join(Random(n).choices(fragments, k=5000))).parts for n in (1, 2)
    )
    assert len(set(align(page, template, 0))) == len(page)


@pytest.fixture(scope="module")
def all_hosts(spark) -> list[tuple[str, list, list]]:
    hosts = [host for host in product(LAYOUTS, (3, 8, 90)) if host != ("deep", 90)]
    return run_extraction(
        spark,
        [
            (f"{layout}.{n_pages}", render_page(layout, n, article(n)), article(n))
            for layout, n_pages in hosts
            for n in range(n_pages)
        ],
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_regardless_of_host_size(all_hosts, layout):
    results = [case for case in all_hosts if case[0].startswith(f"{layout}.")]
    assert results and not [
        (host, actual) for host, actual, expected in results if actual != expected
    ]


def test_handles_host_with_multiple_layouts_and_non_article_pages(spark):
    layouts = ["plain", "table", "sections", "semantic"]
    cases = [
        ("a", render_page(layouts[n % 4], n, article(n)), article(n)) for n in range(60)
    ]
    cases.append(("a", f"<div>{MENU_HTML}</div><div><p>{LEGAL_TEXT}</p></div>", []))
    assert all(
        actual == expected for _, actual, expected in run_extraction(spark, cases)
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark, as_if_large):
    versions = [[*article(8), f"Updated {n % 10} times."] for n in range(30)] + [
        article(1)
    ]
    cases = [
        ("a", render_page("semantic", n, blocks), blocks)
        for n, blocks in enumerate(versions)
    ]
    retitled = [[f"Headline {n}", *article(8)[1:]] for n in range(30)]
    cases += [
        ("b", render_page("semantic", n, blocks), blocks)
        for n, blocks in enumerate(retitled)
    ]
    assert all(
        actual == expected for _, actual, expected in run_extraction(spark, cases)
    )


def test_many_duplicates_and_near_duplicates_do_not_affect_extraction(spark):
    cases = []
    for layout in ("obfuscated", "misnamed"):
        originals = [
            (layout, render_page(layout, n, article(n)), article(n)) for n in range(60)
        ]
        _, markup, blocks = originals[7]
        suffixes = ["", "<!-- {} -->", "<div>Seen {} times</div>"]
        cases += [
            (layout, markup + suffix.format(n), blocks)
            for n in range(3000)
            for suffix in suffixes
        ]
        cases += [*originals, *[originals[8]] * 5]
    assert all(
        actual == expected for _, actual, expected in run_extraction(spark, cases)
    )


def test_retitled_duplicates_do_not_skew_extraction(spark):
    articles = [article(n) for n in range(30)]
    articles += [[f"Title {n}", *articles[7][1:]] for n in range(700)]
    cases = [
        ("a", render_page("obfuscated", n if n < 30 else 7, blocks), blocks)
        for n, blocks in enumerate(articles)
    ]
    assert all(
        actual == expected for _, actual, expected in run_extraction(spark, cases)
    )


def test_keeps_repeated_subheadings_and_table_headers_with_their_content(spark):
    cases = []
    for n in range(6):
        title, first, second = article(9 * n + 1)
        markup = f"""<article><h1>{title}</h1><p>{first}<h2>Method</h2><p>{second}
            <table><tr><th>Serves<td>{n % 2}</table><h2>Follow us</h2><p>All rights reserved."""
        cases.append(
            ("a", markup, [title, first, "Method", second, "Serves", str(n % 2)])
        )
    assert all(
        actual == expected for _, actual, expected in run_extraction(spark, cases)
    )


def test_keeps_article_sections_titled_comments_and_drops_ad_column(spark):
    cases = []
    for n in range(12):
        title, first, second = article(9 * n + 1)
        prefix = f"<article><h1>{title}</h1><p>{first}</p>"
        markup = f"{prefix}<section><h2>Comments</h2><p>{second}</p></section>"
        cases.append(("running", markup, [title, first, "Comments", second]))
        heading = "Comments" if n < 2 else f"Part {n}"
        markup = (
            f"{prefix}<section><h2>{heading}</h2><div><p>{second}</p></div></section>"
        )
        cases.append(("rare", markup, [title, first, heading, second]))
        markup = f"""<div><div class=col><h1>{title}</h1><p>{first}<p>{second}</div>
            <div class=col><p>{generate_text(-2 - n % 3, 12)}</div></div>"""
        cases.append(("twins", markup, [title, first, second]))
    assert not [
        (host, actual)
        for host, actual, expected in run_extraction(spark, cases)
        if actual != expected
    ]


def test_duplicate_pages_are_extracted_per_host(spark, as_if_large):
    def make_case(
        page_id: int | None, host: str, seed: int, *retained_boilerplate: str
    ) -> tuple:
        expected_text = "\n".join([*article(seed), *retained_boilerplate])
        markup = "".join(f"<p>{block}" for block in [*article(seed), "Do not reprint."])
        return page_id, f"http://{host}.example/", markup, expected_text

    cases = [make_case(n, "a", n) for n in range(8)]
    cases += [make_case(None, "a", 3), make_case(None, "b", 3, "Do not reprint.")] * 20
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert_same_rows(
        result_df.drop("n_template"), [(*case[:2], case[3]) for case in cases]
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_article_blocks_with_links_or_ids_are_dropped_only_if_boilerplate(spark, tag):
    rows, expected = [], []
    for n in range(12):
        title, *paragraphs = article(9 * n + 8)
        extra_blocks = [
            f"Town {n % 3}",
            f"Source {n}",
            f"Earlier work {n}",
            f"Halving {n}",
        ]
        markup = f"""<div>{MENU_HTML} <a href=/{n}>Next story {n}</a></div>
            <{tag}><h1>{title}</h1><p>{"<p>".join(paragraphs)}</p>
            <table><tr><td><a href=/t>{extra_blocks[0]}</a></table><ul><li><a href=/s>{extra_blocks[1]}</a></ul>
            <section id=related-work><p>{extra_blocks[2]}</section>
            <section id=binary-search><p>{extra_blocks[3]}</section>
            <ul><li><a href=/m>Mail this</a><li><a href=/p>Print this</a></ul>
            <div id=promo-box>Offer {n % 3}</div><div id=comments><p>Remark {n}</div></{tag}>"""
        rows.append((n, f"http://a.example/{n}", markup))
        expected.append((n, "\n".join([title, *paragraphs, *extra_blocks])))
    assert_same_rows(
        extract_main_text(pages(spark, rows)).select("page_id", "text"), expected
    )


def test_handles_edge_case_pages(spark):
    lines = [f"line {n}" for n in range(20_000)]
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, "http://b.example/", f"<nav>{MENU_HTML}</nav>", ""),
        (4, "http://c.example/", "<p>" + "<p>".join(lines), "\n".join(lines)),
        (
            5,
            "http://d.example/",
            render_page("semantic", 5, article(5)),
            "\n".join(article(5)),
        ),
        (
            6,
            "http://e.example/",
            render_page("sections", 0, article(0)),
            "\n".join(article(0)),
        ),
        *[(None, None, "bare &lt;text&gt;", "bare <text>")] * 3,
    ]
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases])).drop(
        "n_template"
    )
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_text_is_not_shuffled_for_large_tables(spark, as_if_large):
    rows = [
        (n, "http://a.example/", render_page("plain", n, article(n)))
        for n in range(600)
    ]
    result_df = extract_main_text(pages(spark, rows).coalesce(2)).select(
        "page_id", "text"
    )
    assert "texts#" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(result_df, [(n, "\n".join(article(n))) for n in range(600)])


def test_query_extracts_articles_from_sample_pages(spark, data_dir):
    def reference_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|b|br)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        return "\n".join(
            filter(None, [" ".join(html.unescape(block).split()) for block in blocks])
        )

    rows = to_tuples(read_corpus(spark, data_dir, "pages"))
    expected = [
        (page_id, url, reference_text(markup), len(reference_text(markup)))
        for page_id, url, markup in rows
    ]
    assert_same_rows(html_extraction(spark, data_dir), expected)
