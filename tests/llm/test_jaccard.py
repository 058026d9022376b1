import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cartpath.llm import queries
from cartpath.llm.batches import lengths_to_offsets
from cartpath.llm.count_tree import CountTree, count_vectors
from cartpath.llm.jaccard import JaccardJoin
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    prose,
    read_sample_rows,
    split_words,
)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["this", "that", f"edit{seed}"])
    return " ".join(words)


def make_sequential_text(start: int, n_shingles: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + n_shingles + 4))


TEXTS = [
    # Near-duplicates around the similarity threshold, and unrelated texts that share a long footer.
    *(apply_random_edits(prose(1, 100), n, n % 4) for n in range(60)),
    *(f"{prose(200 + n, 3 + n)}\n{prose(2, 60)}" for n in range(25)),
    # A chain of texts whose neighbours have a Jaccard similarity of exactly 0.75, and a pair just below that.
    *(make_sequential_text(10 * n, 70) for n in range(8)),
    make_sequential_text(1000, 69),
    make_sequential_text(1010, 69),
    *(
        "Two Words",
        "two\twords",
        "two words more",
        "words two",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ),
]
ROWS = list(zip(random.Random(0).sample(range(900), len(TEXTS)), TEXTS))


def shingles(text: str | None) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    )


def reference_similar_pairs(rows) -> list[tuple]:
    shingle_sets = [
        (doc_id, shingles(text))
        for doc_id, text in rows
        if doc_id is not None and split_words(text)
    ]
    return [
        (*sorted((left_id, right_id)), n_shared, len(left | right))
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if 3 * len(left) <= 4 * len(right) and 3 * len(right) <= 4 * len(left)
        if (n_shared := len(left & right)) and 100 * n_shared >= 75 * len(left | right)
    ]


def reference_clusters(rows) -> list[tuple]:
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for left_id, right_id, *_ in reference_similar_pairs(rows):
        low, high = sorted((labels[left_id], labels[right_id]))
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return [(doc_id, len(shingles(text)), labels[doc_id]) for doc_id, text in rows]


def test_count_tree_finds_all_similar_pairs_and_prunes_most_candidates():
    rng = np.random.default_rng(0)
    base_sets = [
        rng.integers(-(2**63), 2**63, size) for size in (5, 20, 20, 60, 200, 600)
    ]
    sets = [
        base_set[rng.random(len(base_set)) < 0.9]
        for base_set in base_sets
        for _ in range(40)
    ]
    offsets = lengths_to_offsets([len(tokens) for tokens in sets])
    indices = np.arange(len(sets))
    candidate_counts = []
    tree = CountTree(
        count_vectors(np.concatenate(sets), offsets), np.diff(offsets), indices
    )

    def has_higher_index(point, candidates):
        candidate_counts.append(len(candidates))
        return candidates > point

    pairs = {
        (point, other)
        for point, others in tree.search(indices, 75, has_higher_index)
        for other in others
    }
    sets = list(map(set, sets))
    similar = {
        (a, b)
        for a, b in combinations(indices, 2)
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }
    assert similar <= pairs and all(a // 40 == b // 40 for a, b in pairs)
    assert sum(candidate_counts) < len(sets) ** 2 / 3


@pytest.mark.parametrize("sets_per_block", [512, 6])
def test_clusters_match_brute_force(spark, sets_per_block):
    rows = [*ROWS, *EDGE_CASE_ROWS, (None, TEXTS[0])]
    rows += [
        (950, apply_random_edits(EDGE_CASE_TEXTS[-1], 0, 300)),
        (951, apply_random_edits(prose(96, 70), 0, 1)),
    ]
    assert_same_rows(
        JaccardJoin(sets_per_block=sets_per_block).classes(make_documents(spark, rows)),
        reference_clusters(rows),
    )


def test_pairs_and_membership_match_brute_force(spark):
    pairs, membership = JaccardJoin(sets_per_block=10).pairs(
        make_documents(spark, ROWS)
    )
    set_ids = {shingles(text): doc_id for doc_id, text in sorted(ROWS, reverse=True)}
    assert_same_rows(
        membership,
        [
            (doc_id, len(shingles(text)), set_ids[shingles(text)])
            for doc_id, text in ROWS
        ],
    )
    assert_same_rows(
        pairs,
        reference_similar_pairs([row for row in ROWS if row[0] in set_ids.values()]),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = make_documents(spark, [*ROWS, *EDGE_CASE_ROWS])
    deduplicated = JaccardJoin().keep_one_of_each(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = Counter(
        {label for *_, label in reference_clusters([*ROWS, *EDGE_CASE_ROWS])}
    ) | Counter({None: 2})
    assert Counter(row.doc_id for row in deduplicated.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().keep_one_of_each(make_documents(spark, [])).isEmpty()


def test_sample_clusters_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        queries.near_copy_groups(spark, sample_dir), reference_clusters(rows)
    )
