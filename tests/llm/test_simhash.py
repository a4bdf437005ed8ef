"""Tests comparing SimHash fingerprints, the trie join and connected components with an all-pairs reference."""

import random

import numpy as np
import pytest

from flamewatch.llm import jobs, simhash
from flamewatch.llm.components import find_component_roots
from tests.llm import corpus


def test_job_matches_brute_force(spark, medium_dir):
    expected = corpus.near_duplicates(
        corpus.read(medium_dir, "documents", "doc_id", "text")
    )
    result_df = jobs.near_duplicates(spark, medium_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert corpus.bag(result_df.collect()) == corpus.bag(
        (id_, f"{fp:016x}", root_id) for id_, fp, root_id in expected
    )


def test_incrementally_extended_texts_are_grouped_transitively(spark):
    rows = [(100 - step, corpus.random_text(0, 400 + 3 * step)) for step in range(40)]
    expected = corpus.near_duplicates(rows)
    assert len({fp for _, fp, _ in expected}) > 2 * len(
        {root_id for _, _, root_id in expected}
    )
    actual = simhash.find_near_duplicate_groups(corpus.table(spark, rows)).collect()
    assert corpus.bag(
        (id_, fp % 2**64, root_id) for id_, fp, root_id in actual
    ) == corpus.bag(expected)


def test_edge_case_rows(odd_docs):
    actual = [
        (id_, fp % 2**64, root_id)
        for id_, fp, root_id in simhash.find_near_duplicate_groups(odd_docs).collect()
    ]
    assert corpus.bag(actual) == corpus.bag(
        corpus.near_duplicates(corpus.EDGE_CASE_DOCS)
    )


def test_keeps_one_row_per_group(odd_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    ids = sorted((row.doc_id for row in deduped_df.collect()), key=corpus.id_order)
    assert ids == [-9, 1, 4, 6, 7, 7, 10, 11, 2**62, None]


def test_only_bloom_filter_matches_are_joined(spark, monkeypatch):
    original_split = simhash.KeyBloomFilter.split
    row_counts = []

    def split_and_count(*args):
        parts = original_split(*args)
        row_counts.extend(part.count() for part in parts)
        return parts

    monkeypatch.setattr(simhash.KeyBloomFilter, "split", split_and_count)
    deduped_df = simhash.drop_near_duplicates(
        corpus.table(spark, [(n, corpus.random_text(n % 180, 50)) for n in range(200)])
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(
        range(180)
    ) and row_counts == [20, 180]


def test_empty_input(no_docs):
    assert (
        simhash.find_near_duplicate_groups(no_docs).count()
        == simhash.drop_near_duplicates(no_docs).count()
        == 0
    )


def make_chained_fingerprints(seed, n):
    """Generate fingerprints by flipping a few bits of earlier ones, so that edges form long chains."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(3)] + [0, 2**64 - 1]
    while len(fingerprints) < n:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_join_finds_exactly_the_pairs_within_hamming_distance(monkeypatch, budget):
    monkeypatch.setattr(simhash, "_MAX_NODE_PAIRS", 500)
    fingerprints = np.array(make_chained_fingerprints(budget, 400), np.uint64)
    pair_batches = simhash._iter_close_pairs(
        fingerprints, np.array([0, len(fingerprints)]), budget
    )
    expected = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= budget, 1)
    )
    assert (
        sorted([a, b] for left, right in pair_batches for a, b in zip(left, right))
        == expected.tolist()
    )


def test_repartitioning_oversized_groups_preserves_components(spark):
    fingerprints = make_chained_fingerprints(7, 600)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = simhash.find_hamming_edges(
        corpus.table(spark, zip(signed), "fingerprint long"), 3, max_group=8
    )
    roots = {
        node % 2**64: root % 2**64
        for node, root in find_component_roots(edges).collect()
    }
    expected = corpus.hamming_components(fingerprints, 3)
    root_pairs = {(roots.get(fp, fp), expected[fp]) for fp in fingerprints}
    assert (
        len(root_pairs)
        == len({actual_root for actual_root, _ in root_pairs})
        == len(set(expected.values()))
    )


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(5000, n) for n in range(1000, 3000)]
        + [(7, 7), (1, 0)]
    )
    roots = dict(
        find_component_roots(corpus.table(spark, edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 101), 0) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )
