import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelspark.llm import tokenizing
from panelspark.llm.queries import END_TOKEN_ID, TOKENIZER, read_corpus, token_output
from panelspark.llm.rans import RansCoder, scale_counts
from panelspark.llm.token_files import (
    TokenFiles,
    resolve_tokenizer_path,
    write_token_files,
)
from panelspark.llm.tokenizing import BulkTokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import assert_same_rows, to_tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZs1é漢  　\x85\x1c😀",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))


def reference_token_ids(tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_TOKEN_ID]


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def both_tokenizers(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return BulkTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_text_splitting_preserves_token_ids(both_tokenizers, texts):
    bulk, reference = both_tokenizers
    token_ids, token_counts = bulk.encode(
        [text.encode() for text in texts], END_TOKEN_ID
    )
    actual = [part.tolist() for part in np.split(token_ids, token_counts.cumsum()[:-1])]
    assert actual == [reference_token_ids(reference, text) for text in texts]


def test_cache_eviction_preserves_token_ids(both_tokenizers, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 3000)
    bulk, reference = both_tokenizers
    for text in [generate_text(seed, 100) for seed in range(10)]:
        assert bulk.encode([text.encode()], END_TOKEN_ID)[
            0
        ].tolist() == reference_token_ids(reference, text)


@pytest.mark.parametrize(
    ("n_symbols", "vocabulary"), [(1, 5), (257, 1), (300_001, 70_000)]
)
def test_rans_coder_is_lossless_and_near_entropy_bound(n_symbols, vocabulary):
    symbols = np.random.default_rng(1).zipf(1.3, n_symbols) % vocabulary
    counts = np.bincount(symbols)
    coder = RansCoder(scale_counts(counts))
    states, words = coder.encode(symbols)
    assert (coder.decode(states, words, n_symbols) == symbols).all()
    assert 32 * len(words) <= 1.01 * -np.log2(counts[symbols] / n_symbols).sum()


def test_rans_coder_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="lacks a symbol"):
        RansCoder(scale_counts(np.array([1, 0, 1]))).encode(np.array([1]))


def test_token_ids_round_trip_in_order_across_blocks(spark, tokenizer, tmp_path):
    rows = [*EDGE_CASE_ROWS, *[(i * 37 % 101, generate_text(i, i)) for i in range(100)]]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
        END_TOKEN_ID,
        300,
    )
    files = TokenFiles.open(spark, str(tmp_path))
    actual = sorted(to_tuples(files.documents(), ["start", "doc_id", "ids"]))

    assert_same_rows(
        [row[1:] for row in actual],
        [(i, reference_token_ids(tokenizer, t)) for i, t in rows],
    )
    starts, doc_ids, token_ids = zip(*actual)
    assert list(doc_ids) == [*sorted(i for i, _ in rows if i is not None), None, None]
    assert list(starts) == [0, *accumulate(map(len, token_ids[:-1]))]
    block_starts = [
        start
        for *_, start in sorted(to_tuples(files.index, ["file", "offset", "start"]))
    ]
    assert len(block_starts) > 20 and block_starts == sorted(block_starts)

    block_rows = sorted(
        to_tuples(
            files.where(f"start = {block_starts[9]}").documents(), ["start", "ids"]
        )
    )
    assert block_rows == [
        (start, ids)
        for start, _, ids in actual
        if block_starts[9] <= start < block_starts[10]
    ]


def test_corrupt_block_fails_checksum(spark, tmp_path):
    docs_df = documents(spark, [(1, generate_text(1, 100))])
    files = write_token_files(
        docs_df, str(tmp_path), resolve_tokenizer_path(TOKENIZER), END_TOKEN_ID
    )
    (path,) = tmp_path.glob("blocks/*.rans")
    # Flip one bit to simulate corruption.
    data = bytearray(path.read_bytes())
    data[len(data) // 2] ^= 1
    path.write_bytes(data)
    with pytest.raises(Exception, match="checksum does not match"):
        files.documents().collect()


def test_missing_manifest_raises_and_empty_input_writes_empty_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenFiles.open(spark, str(tmp_path))
    files = write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
        END_TOKEN_ID,
    )
    assert files.documents().isEmpty()


def test_query_matches_reference_tokenizer_on_sample_documents(
    spark, data_dir, tokenizer
):
    expected, start = [], 0
    for doc_id, text in sorted(
        to_tuples(read_corpus(spark, data_dir), ["doc_id", "text"])
    ):
        ids = reference_token_ids(tokenizer, text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_same_rows(token_output(spark, data_dir), expected)
