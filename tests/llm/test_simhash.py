"""Tests for SimHash fingerprints and connected components against an all-pairs reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from reeltally.llm import vantage
from reeltally.llm.components import connected_components
from reeltally.llm.queries import near_duplicate_components
from reeltally.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, make_sentence
from tests.support import assert_same_rows, read_table_rows


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(points, max_distance):
    points = np.array(points, np.uint64)
    is_close = np.bitwise_count(points[:, None] ^ points) <= max_distance
    return np.argwhere(np.triu(is_close, 1)).tolist()


def reference_connected_components(labels, edges):
    labels = list(labels)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_clustered_points(seed):
    """Generate random points, neighbours at Hamming distance 1-5, a chain and a dense cluster."""
    rng = random.Random(seed)

    def flip_bits(point, num_bits, positions=range(64)):
        return point ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    points = [rng.getrandbits(64) for _ in range(1500)]
    points += [flip_bits(point, rng.randint(1, 5)) for point in points[:1000]]
    for _ in range(60):
        points.append(flip_bits(points[-1], 3))
    points += [flip_bits(points[0], rng.randint(2, 7), range(32)) for _ in range(1200)]
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_every_close_pair_shares_a_leaf(distance):
    points = make_clustered_points(distance)
    leaves = {}
    nodes = vantage.build_vp_trees(points[::4], distance, leaf_points=16)
    for routed_points, leaf_ids in vantage.route_to_leaves(nodes, points, distance):
        for point, leaf in zip(routed_points, leaf_ids):
            leaves.setdefault(point, set()).add(leaf)
    assert len(nodes) > 100 and len(leaves) == len(points)
    assert all(
        leaves[points[a]] & leaves[points[b]]
        for a, b in brute_force_close_pairs(points, distance)
    )


def test_vp_trees_prune_most_pairs_with_low_replication():
    points = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    nodes = vantage.build_vp_trees(points, 3, leaf_points=200)
    sizes = nodes["size"][nodes["inner"] < 0]
    assert (sizes**2).sum() < 0.015 * len(points) ** 2 and sizes.sum() < 10 * len(
        points
    )


@pytest.mark.parametrize("shard_size", [256, None])
def test_components_match_all_pairs_reference(spark, set_conf, shard_size):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    points = make_clustered_points(7)
    signed = points.view(np.int64).tolist()
    df = spark.createDataFrame([(point,) for point in signed * 2], "fingerprint bigint")
    roots = reference_connected_components(signed, brute_force_close_pairs(points, 3))
    expected = [pair for pair in zip(signed, roots) if pair[0] != pair[1]]
    assert_same_rows(cluster_fingerprints(df, 3, shard_size).collect(), expected)


def test_shuffled_path_and_star_graphs_form_two_components(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((9999, leaf) for leaf in range(500, 900)), (7, 7)]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), len(edges)
    )
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in [*range(501, 900), 9999]
    ]
    assert_same_rows(actual.collect(), expected)


def test_handles_edge_cases_and_empty_input(spark):
    rows = find_near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    fingerprints = [reference_fingerprint(text) for _, text in EDGE_CASE_ROWS]
    expected = [
        (i, fp, i if fp else 0) for (i, _), fp in zip(EDGE_CASE_ROWS, fingerprints)
    ]
    assert_same_rows(
        [(i, fp % 2**64, component_id) for i, fp, component_id in rows], expected
    )
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    long = make_sentence(3000, 1)
    short = make_sentence(80, 2)
    null_id_text = make_sentence(80, 3)
    rows = [
        (5, long),
        (2, long.upper()),
        (9, long + " more"),
        (None, long),
        (2, short),
        (2, short),
    ]
    docs = make_documents_df(
        spark, [*rows, (None, null_id_text), (None, null_id_text), (7, None), (8, " ")]
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = [(2, long.upper()), (2, short), (None, null_id_text), (7, None)]
    assert_same_rows(deduped.select("doc_id", "text").collect(), expected)


def test_near_duplicate_query_matches_reference(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents")
    ids = [d["doc_id"] for d in docs]
    fingerprints = [reference_fingerprint(d["text"]) for d in docs]
    component_ids = reference_connected_components(
        ids, brute_force_close_pairs(fingerprints, 3)
    )
    expected = zip(ids, (f"{fp:016x}" for fp in fingerprints), component_ids)
    assert_same_rows(near_duplicate_components(spark, medium_dir).collect(), expected)
