"""Tests for sharding and best-fit-decreasing bin packing against an item-by-item reference."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import packing
from reeltally.llm.queries import document_shards
from reeltally.llm.sharding import pack_groups, shard_documents
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, get_max_partition_fraction, read_table_rows

SIZES = st.lists(st.integers(1, 60), max_size=120)


def reference_bin_packing(sizes, capacity):
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
        ]
        if not candidates:
            free_space.append(capacity)
        assignments.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[assignments[-1]] -= size
    return assignments


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def get_shard_loads(rows):
    slots, loads = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        loads[row.shard] += row.size or 0
    assert sorted(slots) == list(range(len(slots)))
    assert all(
        sorted(slot_ids) == list(range(len(slot_ids))) for slot_ids in slots.values()
    )
    return [loads[shard] for shard in sorted(loads)]


@settings(deadline=None)
@given(SIZES, st.integers(1, 150))
def test_histogram_packing_matches_reference(sizes, capacity):
    runs = packing.best_fit_decreasing(histogram(sizes), capacity)
    assert [run.bin for run in runs for _ in range(run.items)] == reference_bin_packing(
        sizes, capacity
    )


@settings(deadline=None)
@given(SIZES, st.integers(1, 12))
def test_tight_capacity_respects_bin_limit(sizes, max_bins):
    capacity = packing.find_tight_capacity(histogram(sizes), max_bins)
    assert len(set(reference_bin_packing(sizes, capacity))) <= max_bins
    lower_bound = max(-(-sum(sizes) // max_bins), 1)
    assert (
        capacity <= lower_bound
        or len(set(reference_bin_packing(sizes, capacity - 1))) > max_bins
    )


def test_packing_scales_to_many_open_bins_and_large_item_counts():
    size_counts = [(size, 1) for size in range(80_000, 60_000, -1)] + [(7, 10**9)]
    runs = packing.best_fit_decreasing(size_counts, 100_000)
    assert sum(run.items for run in runs) == 10**9 + 20_000 and len(runs) < 120_000


def test_packs_groups_into_fixed_capacity_shards(spark):
    rows = [
        ("a", 4),
        ("a", 3),
        ("b", 6),
        ("c", 4),
        (None, 2),
        (None, 1),
        ("d", 25),
        ("e", None),
    ]
    df = spark.createDataFrame(rows, "group string, size int").selectExpr(
        "*", "7 AS Shard"
    )
    packed = pack_groups(df, "group", "size", capacity=10)
    assert packed.columns == ["group", "size", "shard", "slot"]
    assignments = {(row.group, row.shard) for row in packed.collect()}
    assert assignments == {("d", 0), ("a", 1), (None, 1), ("b", 2), ("c", 2), ("e", 3)}


def test_hot_key_gets_dedicated_shard_spread_across_partitions(spark, uncoalesced):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "10 + id % 90 AS size"
    )
    packed = pack_groups(df, "key", "size", shards=10)
    hot, *others = get_shard_loads(packed.collect())
    assert (
        len(others) == 9 and hot > 4 * max(others) and max(others) < 1.001 * min(others)
    )
    assert get_max_partition_fraction(packed.filter("shard = 0")) < 0.8


def test_handles_edge_cases_and_empty_input(spark):
    rows = shard_documents(make_documents_df(spark, EDGE_CASE_ROWS), 5).collect()
    raw = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        [r[:3] for r in rows], [(i, len(b) + 16, zlib.crc32(b)) for i, b in raw]
    )
    assert len(get_shard_loads(rows)) == 5
    assert len({row.shard for row in rows if row.doc_id == 100}) == 1
    assert shard_documents(make_documents_df(spark, []), 5).collect() == []


@pytest.mark.parametrize(
    "limits", [{}, {"shards": 0}, {"shards": 10**9}, {"shards": 2, "capacity": 9}]
)
def test_requires_exactly_one_valid_limit(spark, limits):
    with pytest.raises(ValueError):
        shard_documents(make_documents_df(spark, []), **limits)


def test_sharding_query_produces_forty_balanced_shards(spark, large_dir):
    rows = document_shards(spark, large_dir).collect()
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(large_dir, "documents")
    }
    loads = get_shard_loads(rows)
    assert (
        len(rows) == len(texts) and len(loads) == 40 and max(loads) < 1.01 * min(loads)
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
