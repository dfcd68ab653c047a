"""Tests for the Parquet token store against encoding each text with the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers

from reeltally.llm import encoders
from reeltally.llm.queries import WORD_TOKENIZER_FILE, stored_token_digests
from reeltally.llm.token_store import (
    StorageOptions,
    read_token_range,
    read_tokens,
    write_tokens,
)
from reeltally.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, make_sentence
from tests.support import assert_same_rows, get_physical_plan, read_table_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"
EDGE_CASE_CHARACTERS = "aΣİ's1.,! \n\x0b\x1c\xa0\u0301\u0323가"
LATIN_WORDS = st.lists(
    st.text(st.characters(categories=["L"], max_codepoint=0x24F))
).map(" ".join)


def make_encoder(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def expected():
    return make_encoder(WORD_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def word_encoder():
    with open(tokenizer_path(WORD_TOKENIZER_FILE)) as file:
        return encoders.WordEncoder(file.read())


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(st.text() | st.text(EDGE_CASE_CHARACTERS) | LATIN_WORDS, min_size=1)
)
def test_word_encoder_matches_reference(word_encoder, expected, texts):
    ids, counts = word_encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    actual = [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [expected(text) for text in texts]


def test_only_latin_letter_words_use_fast_path(word_encoder, expected):
    # The last word is deliberately invalid UTF-8.
    words = [
        *map(str.encode, ["Plain", "Straße", "ÉTÉ", "İz", "it's", "a1", "ΟΔΟΣ"]),
        b"a\xffb",
    ]
    assert (
        word_encoder._plain.among(pa.array(words)).tolist() == [True] * 3 + [False] * 5
    )
    text = b" ".join(words)
    ids, _ = word_encoder.encode(pa.array([text]))
    assert ids.tolist() == expected(text.decode(errors="replace"))


@pytest.mark.parametrize("change", ["added word", "split at capitals"])
def test_word_encoder_respects_intra_word_splits(change):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER_FILE))
    text = "rekalomied someThing"
    if change == "added word":
        tokenizer.add_tokens(["kalomi"])
    else:
        camel_case_splitter = normalizers.Replace(Regex(r"(?<=\p{Ll})(?=\p{Lu})"), " ")
        tokenizer.normalizer = normalizers.Sequence(
            [camel_case_splitter, normalizers.Lowercase()]
        )
    ids, _ = encoders.WordEncoder(tokenizer.to_str()).encode(pa.array([text.encode()]))
    assert ids.tolist() == tokenizer.encode(text).ids


def test_word_cache_is_bounded_and_skips_long_words(
    word_encoder, expected, monkeypatch
):
    monkeypatch.setattr(encoders, "_REMEMBERED_WORDS", 40)
    text = f"{'long' * 50} {make_sentence(500, 0)}"
    for _ in range(2):
        assert word_encoder.encode(pa.array([text.encode()]))[0].tolist() == expected(
            text
        )
    assert len(word_encoder._known) <= 40 and b"long" * 50 not in word_encoder._known


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, BYTE_TOKENIZER])
def test_stores_edge_case_rows_in_order_with_contiguous_offsets(
    spark, tmp_path, uncoalesced, name
):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    encode = make_encoder(name)
    write_tokens(
        docs,
        str(tmp_path),
        tokenizer_path(name),
        2,
        by_words=name == WORD_TOKENIZER_FILE,
    )
    rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert_same_rows(
        [(r.doc_id, r.ids) for r in rows],
        [(i, encode(t) + [2]) for i, t in EDGE_CASE_ROWS],
    )
    non_null_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [row.doc_id for row in rows] == [None, None, *non_null_ids]
    assert [r.start for r in rows] == np.cumsum(
        [0] + [len(r.ids) for r in rows[:-1]]
    ).tolist()
    assert all(row.n_tokens == len(row.ids) for row in rows)


def test_empty_input_produces_empty_store(spark, tmp_path):
    write_tokens(
        make_documents_df(spark, []),
        str(tmp_path),
        tokenizer_path(WORD_TOKENIZER_FILE),
        2,
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
    assert read_token_range(spark, str(tmp_path), 0, 9).collect() == []


def test_by_words_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="needs whole texts"):
        path = tokenizer_path(BYTE_TOKENIZER)
        write_tokens(
            make_documents_df(spark, []), str(tmp_path), path, 2, by_words=True
        )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_pushdown_and_range_reads(
    spark, tmp_path, expected, encoding, stored_as
):
    texts = [make_sentence(100, n) for n in range(600)]
    path = str(tmp_path)
    options = StorageOptions(encoding, row_group_bytes=20_000, page_bytes=4096)
    docs = make_documents_df(spark, reversed(list(enumerate(texts))))
    write_tokens(
        docs, path, tokenizer_path(WORD_TOKENIZER_FILE), 2, options, by_words=True
    )

    files = [
        pq.ParquetFile(file).metadata
        for file in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    row_groups = [
        file.row_group(n) for file in files for n in range(file.num_row_groups)
    ]
    id_stats = [group.column(0).statistics for group in row_groups]
    bounds = [bound for stats in id_stats for bound in (stats.min, stats.max)]
    assert len(row_groups) > 3 and bounds == sorted(bounds)
    assert all(
        g.column(0).has_column_index and g.column(3).has_offset_index
        for g in row_groups
    )
    assert all(stored_as in group.column(3).encodings for group in row_groups)

    sizes = read_tokens(spark, path).filter("doc_id = 77").select("start", "n_tokens")
    assert "EqualTo(doc_id,77)" in get_physical_plan(
        sizes
    ) and "ids:" not in get_physical_plan(sizes)
    stream = [token for text in texts for token in [*expected(text), 2]]
    chunks = read_token_range(spark, path, 5000, 6000).orderBy("start").collect()
    assert (
        chunks[0].start == 5000
        and [t for row in chunks for t in row.ids] == stream[5000:6000]
    )


def test_token_digest_query_matches_reference(spark, medium_dir, uncoalesced, expected):
    expected_rows, start = [], 0
    for doc in sorted(
        read_table_rows(medium_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*expected(doc["text"]), 2], "<u4")
        expected_rows.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(stored_token_digests(spark, medium_dir).collect(), expected_rows)
