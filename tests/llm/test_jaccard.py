"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from millwright.llm import jaccard, queries
from millwright.llm.groups import find_connected_components
from millwright.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    read_sample_rows,
    smallest_linked,
)


def shingles(text, shingle_size):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def reference_similar_pairs(shingle_sets, threshold_pct):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and right
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            yield i, j


def reference_duplicate_groups(rows, similarity):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [shingles(text, similarity.words) for _, text in rows]
    roots = smallest_linked(
        len(rows), reference_similar_pairs(shingle_sets, similarity.percent)
    )
    return [
        (doc_id, len(shingle_set), rows[root][0])
        for (doc_id, _), shingle_set, root in zip(rows, shingle_sets, roots)
    ]


def generate_near_duplicates(seed):
    """Generate clusters of texts that differ by small edits, so that many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for num_words, vocab_size in [
        (3, 3),
        (12, 4),
        (25, 5000),
        (60, 30),
        (60, 5000),
        (150, 5000),
    ]:
        cluster = [prose(rng, num_words, vocab_size)]
        for _ in range(50):
            words, position = list(rng.choice(cluster)), rng.randrange(num_words)
            words[position : position + rng.randrange(3)] = prose(
                rng, rng.randrange(3), vocab_size
            )
            cluster.append(words)
        texts += [rng.choice(" \n\t").join(words) for words in cluster]
    rng.shuffle(texts)
    return [
        (doc_id, text.upper() if doc_id % 7 == 0 else text)
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 90), SimilarityConfig(5, 80)], ids=str
)
def test_groups_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 4)
    long_doc_words = prose(random.Random(2), 60_000)
    rows = [
        *generate_near_duplicates(1),
        *EDGE_CASE_DOCUMENTS,
        (800, " ".join(long_doc_words)),
        (801, " ".join(long_doc_words[500:])),
    ]
    rows += [(802, "É"), (803, "é"), (804, "A text WITHOUT an id"), (805, "one  id")]
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, rows), similarity),
        reference_duplicate_groups(rows, similarity),
    )


def test_finds_all_pairs_of_distinct_sets_at_or_above_threshold(spark):
    rows = [
        *generate_near_duplicates(3),
        (900, "a b c d e f g h"),
        (901, "a b c d e f g h i j k"),
    ]
    canonical_ids = {}
    for doc_id, text in rows:
        canonical_ids.setdefault(frozenset(shingles(text, 2)), doc_id)
    sets = list(canonical_ids)
    doc_ids = list(canonical_ids.values())
    index_pairs = reference_similar_pairs(sets, 70)
    expected = [
        (doc_ids[a], doc_ids[b], len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in index_pairs
    ]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), SimilarityConfig(2, 70)
    )
    assert (900, 901, 0.7) in expected
    assert_rows_equal(pairs_df, expected)
    assert_rows_equal(
        members_df,
        [
            (doc_id, canonical_ids[frozenset(shingles(text, 2))] if text else doc_id)
            for doc_id, text in rows
        ],
    )


def test_sample_groups_match_brute_force(spark, tiny_sample):
    rows = read_sample_rows(tiny_sample, "documents", "doc_id", "text")
    assert_rows_equal(
        queries.close_copies(spark, tiny_sample),
        reference_duplicate_groups(rows, queries.NEAR_DUPLICATE_SIMILARITY),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (9100, "ONE ID"), (9101, "A text without an id")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {row for row in EDGE_CASE_DOCUMENTS if row[0]} | {
        (9101, "A text without an id")
    }
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_connected_components_merge_across_tasks(spark):
    edges_df = spark.range(40).selectExpr("id", "id + 2")
    assert_rows_equal(
        find_connected_components(edges_df, links_per_task=10),
        [(node, node % 2) for node in range(2, 42)],
    )


def test_handles_empty_corpus(spark):
    assert_rows_equal(find_near_duplicate_groups(documents(spark, [])), [])
