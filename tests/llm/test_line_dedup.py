"""Tests for line deduplication against a brute-force search of all earlier documents."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reeltally.llm.line_dedup import (
    MIN_BYTES,
    SECTION_LINES,
    find_duplicate_blocks,
    deduplicate_lines,
    drop_duplicate_lines,
)
from reeltally.llm.patience import find_matching_blocks
from reeltally.llm.queries import documents_without_copied_lines
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_paragraphs,
    make_sentence,
)
from tests.support import assert_same_rows, read_table_rows


def run_line_dedup(spark, texts, **options):
    result = deduplicate_lines(make_documents_df(spark, enumerate(texts)), **options)
    return [row.text for row in result.orderBy("doc_id").collect()]


def counts_alone(line):
    text = line.decode()
    words = [word for word in text.split() if any(map(str.isalnum, word))]
    return len(words) >= 4 or (text[-1] in ".!?…" and any(map(str.isalpha, text)))


def assert_removes_exactly_duplicates(texts, results):
    """Assert that duplicate blocks, and no other lines, are removed.

    A block is a duplicate if it appears in an earlier document and is at least ``MIN_BYTES``
    long or contains a sentence. Whole-document copies are duplicates regardless of length.
    """
    seen_blocks, seen_docs = set(), set()
    for text, result in zip(texts, results, strict=True):
        lines = tuple(
            line.strip() for line in text.encode().split(b"\n") if line.strip()
        )
        is_sentence = list(map(counts_alone, lines))
        blocks, duplicate_indices = set(), set(
            range(len(lines)) if lines in seen_docs else ()
        )
        for start in range(len(lines)):
            for stop in range(start + 1, min(start + MIN_BYTES, len(lines)) + 1):
                block = lines[start:stop]
                if any(is_sentence[start:stop]) or sum(map(len, block)) >= MIN_BYTES:
                    blocks.add(block)
                    duplicate_indices.update(
                        range(start, stop) if block in seen_blocks else ()
                    )
        seen_blocks |= blocks
        seen_docs.add(lines)
        remaining = [
            line.strip() for line in result.encode().split(b"\n") if line.strip()
        ]
        assert remaining == [
            line for i, line in enumerate(lines) if i not in duplicate_indices
        ]


def test_patience_diff_anchors_on_unique_lines_in_order():
    assert find_matching_blocks("xabcyde", "deqabcz") == [(1, 3, 3)]
    assert find_matching_blocks("p}u}q", "r}}}u}s") == [(1, 3, 3)]
    assert find_matching_blocks("", "abc") == find_matching_blocks("abc", "xyz") == []


@given(st.text("abcdefg", max_size=20), st.text("abcdefg", max_size=20))
def test_matching_blocks_are_equal_and_ordered_on_both_sides(left, right):
    prev_end = 0, 0
    for i, j, size in find_matching_blocks(left, right):
        assert (
            left[i : i + size] == right[j : j + size]
            and i >= prev_end[0]
            and j >= prev_end[1]
        )
        prev_end = i + size, j + size


def test_removes_copied_moved_and_repeated_blocks_from_later_documents(spark):
    a, b, c, d, unique, extra = make_paragraphs(6, "blocks")
    texts = [
        f"Title\n{a}\nshort\n{b}\n{c}\n{d}\n{d}",
        f"{unique}\n\n  {a}\r\n\nshort\n{b}\n\nTitle",
        f"{c}\n{extra}\n{a}\nkept\n{c}\n{extra}",
        f"Title\n{a}\nshort\n{b}\n{c}\n{d}\n{d}",
    ]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        f"{unique}\n\n\nTitle",
        f"{extra}\nkept\n{extra}",
        "",
    ]
    blocks = find_duplicate_blocks(make_documents_df(spark, enumerate(texts))).filter(
        "doc.doc_id = 1"
    )
    assert [row[1:] for row in blocks.collect()] == [(2, 5, 0, 1)]


def test_removes_widely_shared_block_of_short_lines(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    passage = "\n".join(make_sentence(4, f"verse {n}") for n in range(15))
    unique = [make_sentence(30, n) for n in range(600)]
    texts = [f"{text}\n{passage}" for text in unique]
    assert run_line_dedup(spark, texts) == [texts[0], *unique[1:]]


@pytest.mark.parametrize("rare_limit", [1, 1000])
def test_removes_short_duplicate_line_from_distinct_documents(spark, rare_limit):
    # Synthetic footers.
    footers = [
        "Sign up for our weekly letter today",
        "All rights reserved.",
        "欢迎订阅我们的周报",
    ]
    unique = [make_paragraphs(2, f"around {n}") for n in range(9)]
    texts = [
        f"Title\n{a}\n{footers[n % 3]}\n{b}\n* * * *\n1."
        for n, (a, b) in enumerate(unique)
    ]
    without_footers = [f"Title\n{a}\n{b}\n* * * *\n1." for a, b in unique]
    assert (
        run_line_dedup(spark, texts, rare_limit=rare_limit)
        == texts[:3] + without_footers[3:]
    )


def test_removes_only_whole_line_matches(spark):
    passage = make_sentence(60, "quoted")
    embedded = f"{make_sentence(10, 'before')} {passage} {make_sentence(10, 'after')}"
    assert run_line_dedup(spark, [passage, embedded, f"own\n{passage}"]) == [
        passage,
        embedded,
        "own",
    ]


def test_removes_whole_document_duplicates_regardless_of_length(spark):
    texts = ["Home\nAbout us", "Home", " Home\n\nAbout us", "Home\nContact", "Home"]
    assert run_line_dedup(spark, texts) == [texts[0], "Home", "", texts[3], ""]


def test_removes_duplicate_fragments_around_sentence_first_seen_without_them(spark):
    sentence = make_sentence(5, "shared")
    unique = "\n".join(make_paragraphs(SECTION_LINES - 2, "own"))
    block = f"Title\n{sentence}\nRead more\nShare"
    texts = [sentence, block, f"{unique}\n{block}\nkept"]
    assert run_line_dedup(spark, texts) == [
        sentence,
        "Title\nRead more\nShare",
        f"{unique}\nkept",
    ]


@pytest.mark.parametrize("rare_limit", [1, 4, 1000])
def test_matches_reference_on_random_shared_lines(spark, rare_limit):
    rng = random.Random(rare_limit)
    pool = [make_sentence(rng.choice([1, 3, 6, 20]), n) for n in range(120)] + [""] * 5
    rng.shuffle(pool)
    blocks = [
        pool[(start := rng.randrange(125)) : start + rng.randint(1, 6)]
        for _ in range(400)
    ]
    texts = [
        "\n".join(sum(blocks[start : start + 5], [])) for start in range(0, 400, 5)
    ]
    assert_removes_exactly_duplicates(
        texts, run_line_dedup(spark, texts, rare_limit=rare_limit)
    )


def test_handles_edge_cases_and_empty_input(spark):
    lines = LONG_TEXT.split("\n")
    later_rows = [(200, "\n".join(reversed(lines))), (None, f"new\n{lines[3]}")]
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, *later_rows])
    expected = [
        *((*row, 0) for row in EDGE_CASE_ROWS),
        (200, "", len(lines)),
        (None, "new", 1),
    ]
    assert_same_rows(deduplicate_lines(docs).collect(), expected)
    deduped = drop_duplicate_lines(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(
        deduped.select("doc_id", "text").collect(), [*EDGE_CASE_ROWS, (None, "new")]
    )
    assert deduplicate_lines(make_documents_df(spark, [])).collect() == []


def test_line_dedup_query_matches_reference(spark, medium_dir):
    docs = sorted(
        read_table_rows(medium_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    rows = documents_without_copied_lines(spark, medium_dir).orderBy("doc_id").collect()
    assert_removes_exactly_duplicates(
        [doc["text"] for doc in docs], [row.text for row in rows]
    )
    assert all(
        (row.text == doc["text"]) == (not row.removed_lines)
        for row, doc in zip(rows, docs)
    )
