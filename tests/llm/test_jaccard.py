"""Tests that the Jaccard join finds exactly the same links and components as a brute-force all-pairs comparison."""

import random
from unittest.mock import patch

import pytest

from tapewise.llm.components import find_connected_components
from tapewise.llm.jaccard import JaccardJoin
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_documents_df,
    with_conflicting_columns,
)
from tests.test_work_done import measured


def generate_near_duplicates() -> list[str | None]:
    """Generate chains of edited texts of varied length and vocabulary, with similarities straddling any threshold."""
    rng, texts = random.Random(1), []
    for length, vocab_size in [
        (8, 3),
        (14, 40),
        (30, 4),
        (30, 900),
        (60, 900),
        (150, 6),
        (150, 900),
        (600, 900),
    ]:
        variants = [[f"w{rng.randrange(vocab_size)}" for _ in range(length)]]
        for _ in range(24):
            words = list(rng.choice(variants))
            pos = rng.choice([0, length, rng.randrange(length)])
            words[pos : pos + rng.randrange(2 + length // 40)] = [
                f"W{rng.randrange(vocab_size)}"
            ] * rng.randrange(2)
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        *EDGE_CASE_TEXTS,
        "ONE\ttwo\n",
        "café",
        "CAFÉ",
        EDGE_CASE_TEXTS[-1] + " more",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("session", "width", "percent", "boundary"),
    [
        ("spark", 3, 90, None),
        ("spark", 5, 80, 0),
        ("spark", 1, 60, 1000),
        ("large_scale_spark", 2, 75, 28),
    ],
)
def test_links_and_components_match_brute_force(
    request, session, width, percent, boundary
):
    texts = generate_near_duplicates()
    sets = [
        (doc_id, brute_force.shingles(text, width)) for doc_id, text in enumerate(texts)
    ]
    links = brute_force.find_similar_pairs(sets, percent)
    component_ids = brute_force.components(links)
    canonical = {ngrams: doc_id for doc_id, ngrams in reversed(sets)}

    with patch("tapewise.llm.shingles.SLICE_BYTES", 30_000):
        join = JaccardJoin(
            documents(request.getfixturevalue(session), texts), width, percent, boundary
        )
    assert_same_rows(
        join.components(),
        [(i, len(ngrams), component_ids.get(i, i)) for i, ngrams in sets],
    )
    assert_same_rows(
        join.links(), [link for link in links if {*link[:2]} <= {*canonical.values()}]
    )
    assert_same_rows(
        join.copies(),
        [
            (i, canonical[ngrams])
            for i, ngrams in sets
            if ngrams and canonical[ngrams] < i
        ],
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g h i j", "a b c d e f g h i", "a b c d e f g h"]
    assert_same_rows(JaccardJoin(documents(spark, texts), 1, 90).links(), [(0, 1, 0.9)])


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    original = generate_prose(0, 200).split()
    pair_counts = []
    near_duplicates = (
        " ".join([*original[: n % 200], f"edit{n}", *original[n % 200 + 1 :]])
        for n in range(600)
    )
    verify = JaccardJoin._checked

    def count_and_verify(join, candidates):
        pair_counts.append(
            candidates.select("doc_id", "other_doc_id").distinct().count()
        )
        return verify(join, candidates)

    with patch.object(JaccardJoin, "_checked", count_and_verify):
        components = JaccardJoin(documents(spark, near_duplicates), 3, 90).components()
    assert collect_rows(components.select("component_id").distinct()) == [(0,)]
    assert sum(pair_counts) < 10 * 600


def test_avoids_enumerating_all_subsets_of_long_prefixes_for_similar_texts(spark):
    rng, texts = random.Random(4), []
    for _ in range(300):
        edit_positions = rng.sample(range(5, 295, 5), 16)
        texts.append(
            " ".join(f"edit{n}" if n in edit_positions else f"w{n}" for n in range(300))
        )
    with measured(spark) as metrics:
        assert_same_rows(
            JaccardJoin(documents(spark, texts)).components(),
            [(n, 296, n) for n in range(300)],
        )
    assert metrics.rows < 3 * 300 * 296


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    text = generate_prose(1, 100)
    rows = [
        (9, text),
        (4, f"{text} end"),
        (4, f"{text} end"),
        (6, text),
        (None, text),
        (1, None),
        (2, None),
        (3, "x"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [(*row, None, None) for row in rows]),
        "row",
        "component_id",
        "size",
    )
    deduplicated = JaccardJoin(docs).one_per_component()
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id"), zip([4, None, 1, 2, 3]))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_table_without_words_has_no_links(spark, texts):
    assert_same_rows(
        JaccardJoin(documents(spark, texts)).components(),
        [(n, 0, n) for n in range(len(texts))],
    )


def test_rejects_threshold_of_50_percent_or_less(spark):
    with pytest.raises(ValueError, match="over 50"):
        JaccardJoin(documents(spark, []), percent=50)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(999, n) for n in range(200, 300)]
        + [(-5, -5)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    expected = [
        pair for pair in brute_force.components(edges).items() if pair[0] != pair[1]
    ]
    assert_same_rows(
        find_connected_components(spark.createDataFrame(edges, "a long, b long")),
        expected,
    )
