import json
import re
from random import Random

import pytest

from panelspark.llm.licenses import LicenseNotice, scan_licenses
from panelspark.llm.queries import license_scan, read_corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import assert_same_rows, to_tuples

BASE_LICENSES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_span_offsets_refer_to_original_text(spark):
    text = "Ünï 漢字: © ALL  Rights\nReserved! Under the GNU Generl Pubic License; CC-BY-SA."
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert [(span.word, span.label, span.edits, span.found) for span in row.spans] == [
        (3, "reserved", 0, "ALL  Rights\nReserved"),
        (9, "gpl", 2, "Generl Pubic License"),
        (12, "cc-by", 0, "CC-BY"),
        (12, "cc-by-sa", 0, "CC-BY-SA"),
    ]
    assert all(text[span.start : span.end] == span.found for span in row.spans)
    assert (row.n_words, row.labels, row.score) == (
        15,
        ["cc-by", "cc-by-sa", "gpl", "reserved"],
        1,
    )


def test_seeded_fuzzy_search_matches_brute_force(spark):
    # The notices are intentionally misspelt.
    phrase = "all rights reserved"
    rng = Random(1)
    texts = []
    for i in range(400):
        mutated = list(phrase)
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(mutated) + 1)
            inserted = rng.choices("lrse x", k=rng.randint(0, 1))
            mutated[pos : pos + rng.randint(0, 1)] = inserted
        texts.append(
            " ".join(
                [generate_text(i, i % 3), "".join(mutated), generate_text(0, i % 2)]
            )
        )

    def brute_force_score(text: str) -> float:
        words = split_words(text)
        candidates = [
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        edits = min(edit_distance(phrase, candidate) for candidate in candidates)
        return 1 - edits / len(phrase) if edits <= 2 else 0.0

    result_df = scan_licenses(
        documents(spark, enumerate(texts)), [LicenseNotice("reserved", phrase, 2)]
    )
    assert_same_rows(
        result_df.select("doc_id", "score"), enumerate(map(brute_force_score, texts))
    )


def test_short_names_allow_one_edit_outside_acronym(spark):
    # The notices are synthetic and intentionally misspelt.
    cases = {
        "Released under the MIT Licnse.": [("mit", 1)],
        "BSD Licence": [("bsd", 1)],
        "MIT License": [("mit", 0)],
        "MIT Licence": [("mit", 0)],
        **dict.fromkeys(
            ["MIX License", "BSL License", "submit license", "MIT Lcnse"], []
        ),
    }
    for pos in range(7):
        for replacement in ("", "x", "x" + "license"[pos], "license"[pos] + "x"):
            cases[
                f"a BSD {'license'[:pos]}{replacement}{'license'[pos + 1 :]} applies"
            ] = [("bsd", 1)]
    rows = scan_licenses(documents(spark, enumerate(cases))).sort("doc_id").collect()
    actual = [[(span.label, span.edits) for span in row.spans] for row in rows]
    assert dict(zip(cases, actual)) == cases


def test_edge_case_rows_have_no_notices(spark):
    expected = [
        (doc_id, len(split_words(text)), [], [], 0.0) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(scan_licenses(documents(spark, EDGE_CASE_ROWS)), expected)
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="more characters than edits"):
        scan_licenses(documents(spark, []), [LicenseNotice("x", "ab", 2)])


def test_query_counts_exact_matches_of_base_phrases(spark, data_dir, tmp_path):
    texts = [
        "cc by cc-by_CC.BY acc by cc bye",
        "al all rights reserved all rights reserved d all rights reserve",
        generate_text(1, 30_000) + " General Public License",
        "écc by",
    ]
    rows = [
        *to_tuples(read_corpus(spark, data_dir), ["doc_id", "text"]),
        *enumerate(texts),
        *EDGE_CASE_ROWS,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def reference_scan(text: str | None) -> tuple:
        words = split_words(text)
        ngrams = [
            (pos, " ".join(words[pos : pos + n]))
            for pos in range(len(words))
            for n in (2, 3)
        ]
        label_by_pos = {
            pos: BASE_LICENSES[ngram] for pos, ngram in ngrams if ngram in BASE_LICENSES
        }
        bounds = [agg(label_by_pos, default=None) for agg in (min, max)]
        return (
            len(words),
            len(label_by_pos),
            *bounds,
            ",".join(sorted(set(label_by_pos.values()))),
        )

    actual = to_tuples(license_scan(spark, str(tmp_path)))
    assert_same_rows(
        [row[:6] for row in actual],
        [(doc_id, *reference_scan(text)) for doc_id, text in rows],
    )
    for *_, labels, _, spans in actual:
        assert labels == ",".join(sorted({span["label"] for span in json.loads(spans)}))
