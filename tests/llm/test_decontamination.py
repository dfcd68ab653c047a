"""Tests for decontamination and greedy string tiling against a brute-force reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import decontamination
from reeltally.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from reeltally.llm.queries import benchmark_contamination
from reeltally.llm.tiling import greedy_string_tiling
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_sentence,
    make_words,
)
from tests.support import assert_same_rows, read_table_rows

TOKENS = st.lists(st.integers(1, 3), max_size=25)


def reference_greedy_tiling(text, item, min_match):
    text, item, tiles = list(text), list(item), []
    while True:
        length, i, j = 0, 0, 0
        for b in range(len(item)):
            for a in range(len(text)):
                n = 0
                while (
                    a + n < len(text)
                    and b + n < len(item)
                    and text[a + n] == item[b + n]
                ):
                    n += 1
                if n > length:
                    length, i, j = n, a, b
        if length < min_match:
            return tiles
        text[i : i + length], item[j : j + length] = [-1] * length, [-2] * length
        tiles.append((i, j, length))


def items(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string").selectExpr(
        "*", "0 AS item", "0 AS doc_id"
    )


@settings(deadline=None, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiling_matches_reference(text, item, min_match):
    actual = greedy_string_tiling(
        np.array(text, np.uint64), np.array(item, np.uint64), min_match
    )
    assert actual == reference_greedy_tiling(text, item, min_match)


def test_detects_reordered_and_reformatted_passages(spark):
    tokens = make_words(40, "item")
    a, b, c, d = (" ".join(tokens[i : i + 10]) for i in range(0, 40, 10))
    texts = [
        f"{make_sentence(30, 1)} {a.upper()}, {b}!\n{c} -- {d} {make_sentence(5, 2)}",
        f"{d} {make_sentence(9, 3)} {b} {a} {make_sentence(9, 4)}",
        f"{a} {make_sentence(9, 5)} {a} {a} {b.rpartition(' ')[0]}",
        " ".join(reversed(tokens)),
    ]
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        items(spark, [(7, " ".join(tokens))]),
    )
    assert sorted(
        (*row[:3], list(map(tuple, row.tiles))) for row in leaks.collect()
    ) == [
        (0, 7, 1.0, [(30, 0, 40)]),
        (1, 7, 0.75, [(29, 0, 10), (19, 10, 10), (0, 30, 10)]),
    ]


def test_detects_passages_in_text_without_spaces(spark):
    # Synthetic text of random Chinese characters.
    characters = "".join(map(chr, random.Random(0).sample(range(0x4E00, 0x9000), 60)))
    item = f"{characters[:12]}DNA{characters[12:24]}"
    filler = characters[24:]
    texts = [
        filler[:9] + item + filler[9:],
        item[15:] + filler + item[:15],
        filler + item[:8],
    ]
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)), items(spark, [(7, item)])
    )
    assert sorted(
        (*row[:3], list(map(tuple, row.tiles))) for row in leaks.collect()
    ) == [
        (0, 7, 1.0, [(9, 0, 25)]),
        (1, 7, 1.0, [(48, 0, 13), (0, 13, 12)]),
    ]


@pytest.mark.parametrize("filter_sizes", [range(16, 30), range(6, 7)])
def test_finds_all_leaks_despite_boilerplate_or_saturated_filter(
    spark, monkeypatch, filter_sizes
):
    monkeypatch.setattr(decontamination, "_FILTER_SIZES", filter_sizes)
    rng = random.Random(0)
    prompt = make_words(11, "prompt")
    benchmark_items = [prompt + make_words(rng.randint(2, 20), n) for n in range(24)]
    texts = []
    for n in range(40):
        source = rng.choice(benchmark_items)
        spans = [sorted(rng.sample(range(len(source) + 1), 2)) for _ in range(3)]
        texts.append(
            [
                w
                for start, end in spans
                for w in source[start:end] + make_words(n % 3, -n)
            ]
        )
    expected = [
        (doc_id, item_id, covered / len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(benchmark_items)
        if (covered := sum(t[2] for t in reference_greedy_tiling(text, item, 4)))
        >= max(len(item) / 2, 10)
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    leaks = find_leaks(docs, items(spark, enumerate(map(" ".join, benchmark_items))))
    assert len(expected) > 20
    assert_same_rows(leaks.drop("tiles").collect(), expected)


def test_handles_edge_cases_and_empty_input(spark):
    suffix = LONG_TEXT[-300:].split(" ", 1)[1]
    repeated = make_sentence(60, "repeated")
    item_rows = [
        (1, None),
        (2, ""),
        (3, "Two Words"),
        (4, suffix),
        (6, repeated),
        (5, repeated),
    ]
    benchmark = items(
        spark, [*item_rows, (7, "same " * 30), (None, make_sentence(60, "second use"))]
    )
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    top_match = {
        LONG_TEXT: 4,
        repeated: 5,
        "same " * 3000: 7,
        make_sentence(60, "second use"): None,
    }
    expected = [
        (i, t in top_match, top_match.get(t), 1.0 if t in top_match else None)
        for i, t in EDGE_CASE_ROWS
    ]
    assert_same_rows(flag_contaminated(docs, benchmark).collect(), expected)
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        [r[:2] for r in clean_docs.collect()],
        [r for r in EDGE_CASE_ROWS if r[1] not in top_match],
    )
    assert drop_contaminated(docs, items(spark, [])).count() == len(EDGE_CASE_ROWS)
    assert flag_contaminated(make_documents_df(spark, []), benchmark).collect() == []


def test_contamination_query_matches_reference(spark, medium_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    item_texts = [
        normalize(item["text"]) for item in read_table_rows(medium_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in read_table_rows(medium_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in item_texts))
        for doc_id, text in texts.items()
    ]
    flagged = benchmark_contamination(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(flagged.collect(), expected)
