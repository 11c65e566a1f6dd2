"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tastegrid.llm import jobs, simhash
from tastegrid.plans.scratch import Scratch
from tastegrid.sources.tables import create_local_table
from tests.llm import corpus
from tests.support import assert_same_rows


def fingerprint(text):
    words = [word.encode().lower() for word in corpus.split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_fingerprinted_rows(rows):
    """Return near-duplicate groups as lists of (row, fingerprint) pairs."""
    groups = []
    for row in rows:
        row_fp = fingerprint(row[1])
        matching_groups = [
            g
            for g in groups
            if any((row_fp ^ other_fp).bit_count() <= 2 for _, other_fp in g)
        ]
        groups = [g for g in groups if g not in matching_groups] + [
            sum(matching_groups, [(row, row_fp)])
        ]
    return groups


def min_doc_id(group):
    return min((row[0] for row, _ in group if row[0] is not None), default=None)


@pytest.fixture(scope="module")
def rows():
    words = corpus.generate_text(0, 900).split()
    overlapping_texts = [
        " ".join(words[shift : shift + 800]) for shift in range(0, 100, 2)
    ]
    return corpus.EDGE_CASE_ROWS + corpus.make_document_rows(
        [*overlapping_texts, corpus.generate_text(10).upper()], 1000
    )


def test_groups_match_brute_force_pairwise_comparison(spark, rows, tmp_path):
    rows = rows + corpus.read_test_data_rows()
    groups = group_fingerprinted_rows(rows)
    assert any(
        (a ^ b).bit_count() > 2 for g in groups for (_, a), (_, b) in combinations(g, 2)
    )
    expected = [
        (row[0], f"{row_fp:016x}", min_doc_id(g)) for g in groups for row, row_fp in g
    ]
    assert_same_rows(
        jobs.simhash_groups(spark, corpus.write_corpus_tables(spark, rows, tmp_path)),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = corpus.table(spark, rows)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(min_doc_id(group),) for group in group_fingerprinted_rows(rows)],
    )


def test_deduplication_breaks_ties_deterministically(spark, many_hot_keys):
    tied_rows = [
        corpus.make_document_row(1, corpus.generate_text(1), source=source)
        for source in ("a", "b", None)
    ]
    other_rows = (
        corpus.make_document_rows(
            [corpus.generate_text(1)] * 20 + [corpus.generate_text(2)]
        )
        * 2
    )
    result, reordered_result = (
        simhash.drop_near_duplicates(corpus.table(spark, rows))
        .orderBy("doc_id")
        .collect()
        for rows in (tied_rows + other_rows, other_rows + tied_rows[::-1])
    )
    assert result == reordered_result and [row.doc_id for row in result] == [1, 120]


@pytest.mark.parametrize(
    ("max_distance", "subtree"), [(0, 10_000), (2, 100), (5, 10_000)]
)
def test_trie_finds_all_pairs_within_hamming_distance(
    spark, monkeypatch, max_distance, subtree
):
    monkeypatch.setattr(simhash, "LEAVES_PER_SUBTREE", subtree)
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(rng.choice([56, 64])) for _ in range(30)] + [
        0,
        2**64 - 1,
    ]
    fingerprints = {
        (centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3))))
        - 2**63
        for centre in centres * 25
    }
    with Scratch(spark) as scratch:
        fingerprints_df = create_local_table(
            spark, zip(fingerprints), "fingerprint bigint"
        )
        edges = simhash.find_hamming_edges(
            fingerprints_df, max_distance, scratch
        ).collect()
    pairs = combinations(fingerprints, 2)
    expected = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert set(map(frozenset, edges)) == set(map(frozenset, expected))
