"""Tests for SimHash fingerprints against a per-bit reference and for the index against an all-pairs search."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql.functions import xxhash64

from tapewise.llm.simhash import (
    MAX_COUNT,
    MAX_LENGTH,
    SimHashIndex,
    as_hex,
    compute_fingerprints,
)
from tests.compare import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_documents_df,
    with_conflicting_columns,
    words,
)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprint_bits_match_weighted_vote_of_word_hashes(any_spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 300),
        "tie vote",
        "abc xyz",
        "b a b b b b B",
    ]
    counts_per_doc = [Counter(words(text and text.lower())) for text in texts]
    vocabulary_df = any_spark.createDataFrame(
        list(zip(set().union(*counts_per_doc))), "word string"
    )
    word_hashes = dict(collect_rows(vocabulary_df.select("word", xxhash64("word"))))

    def compute_bit_score(word_counts: Counter, bit: int) -> int:
        weights = (
            (word, min(n, MAX_COUNT) * min(len(word), MAX_LENGTH))
            for word, n in word_counts.items()
        )
        return sum(
            weight if word_hashes[word] >> bit & 1 else -weight
            for word, weight in weights
        )

    expected = (
        sum(1 << bit for bit in range(64) if compute_bit_score(word_counts, bit) > 0)
        for word_counts in counts_per_doc
    )
    result_df = compute_fingerprints(documents(any_spark, texts)).select(
        "doc_id", as_hex("fingerprint")
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, f"{fingerprint:016x}")
            for doc_id, fingerprint in enumerate(expected)
        ],
    )


def test_hamming_distance_separates_near_duplicates_from_unrelated_texts(spark):
    text = generate_prose(1, 2000)
    texts = [
        f"Preface. {text[:-20]}",
        text,
        *(generate_prose(seed, 2000) for seed in range(2, 12)),
    ]
    near_duplicate, *originals = (
        fingerprint
        for _, fingerprint in sorted(
            collect_rows(compute_fingerprints(documents(spark, texts)))
        )
    )
    assert hamming_distance(near_duplicate, originals[0]) <= 3
    unrelated_distances = [
        hamming_distance(*pair) for pair in combinations(originals, 2)
    ]
    assert min(unrelated_distances) > 15
    assert sum(unrelated_distances) / len(unrelated_distances) > 27


def test_preserves_row_count_for_heavily_duplicated_row(spark):
    duplicates_df = spark.range(25_001).selectExpr(
        "7L AS doc_id", "'the same words' AS text"
    )
    assert [
        row["count"]
        for row in compute_fingerprints(duplicates_df)
        .groupBy("doc_id", "fingerprint")
        .count()
        .collect()
    ] == [25_001]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = (
        [(1, "a b", None, None)] * 2
        + [(1, None, None, None)] * 2
        + [(None, "b  A", None, None)]
    )
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "weight", "word", "copies"
    )
    result_df = compute_fingerprints(docs_df, ["doc_id", "weight"])
    (fingerprint,) = {row[2] for row in collect_rows(result_df)} - {0}
    assert_same_rows(
        result_df,
        [(doc_id, "clash", fingerprint if text else 0) for doc_id, text, *_ in rows],
    )
    assert "Python" not in get_query_plan(result_df)
    assert (
        SimHashIndex(compute_fingerprints(docs_df.limit(0)))
        .with_neighbour_counts()
        .isEmpty()
    )


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 7), (0, 1)])
def test_index_finds_each_pair_within_radius_exactly_once(spark, radius, blocks):
    rng, fingerprints = random.Random(radius), []
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]:
        fingerprints += [
            (centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))) - 2**63
            for n in range(50)
        ]
    fingerprints_df = spark.createDataFrame(
        [(value, "clash") for value in [*fingerprints, None]],
        "fingerprint long, n_near string",
    )

    with patch("tapewise.llm.simhash.TILE_FINGERPRINTS", 8):
        index = SimHashIndex(fingerprints_df, radius, blocks)
        pairs_df = index.pairs()
        counts_df = index.with_neighbour_counts()
    distances = (
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(fingerprints)), 2)
    )
    assert_same_rows(pairs_df, [pair for pair in distances if pair[2] <= radius])
    expected_counts = [
        (
            value,
            sum(hamming_distance(value, other) <= radius for other in fingerprints) - 1,
        )
        for value in fingerprints
    ]
    assert_same_rows(counts_df, [*expected_counts, (None, 0)])
