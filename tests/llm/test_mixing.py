"""Tests that a mixture meets its word count targets regardless of partitioning and that blocks match reported usage."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tapewise.llm.mixing import Mixture, cycled_weights, named_weights, permute_index
from tests.compare import assert_same_rows, get_query_plan, collect_rows
from tests.llm.brute_force import compute_mix_targets
from tests.llm.corpus import (
    documents,
    create_documents_df,
    with_conflicting_columns,
    words,
)

SOURCE_DOC_COUNTS = {
    "Z": 12,
    "big": 150,
    "small": 2,
    "～": 20,
    "\U0001f600": 9,
    None: 25,
}
WEIGHTS = {"Z": 5, "big": 2, "blank": 1, "small": 5, "～": 2, "\U0001f600": 1, None: 5}

# Each word encodes its document ID and its position in that document.
ROWS = [
    (
        doc_id,
        " ".join(
            f"{doc_id}:{position}"
            for position in range(doc_id * 37 % 50 if doc_id != 20 else 3000)
        ),
        "en",
        source,
    )
    for doc_id, source in enumerate(Counter(SOURCE_DOC_COUNTS).elements())
] + [(1000, None, None, "blank"), (1001, " \n", None, "big")]


def create_mixture(docs_df, **options) -> Mixture:
    return Mixture(
        docs_df, cycled_weights([5, 2, 1]), block_words=16, shard_blocks=8, **options
    )


def sum_by_source(pairs) -> Counter:
    totals = Counter()
    for source, amount in pairs:
        totals[source] += amount
    return totals


@pytest.fixture(scope="module")
def mixture(spark):
    return create_mixture(
        with_conflicting_columns(
            create_documents_df(spark, ROWS), "row", "size", "count", "row_key", "start"
        )
    )


@pytest.fixture(scope="module")
def usage(mixture):
    return mixture.usage().collect()


def test_sources_meet_targets_with_at_most_3x_upsampling(usage):
    source_sizes = sum_by_source(
        (source, len(words(text))) for _, text, _, source in ROWS
    )
    targets = compute_mix_targets(source_sizes, WEIGHTS, source_sizes.total())
    expected = [
        (doc_id, len(words(text)), source_sizes[source], targets[source])
        for doc_id, text, _, source in ROWS
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    assert targets["small"] == 3 * source_sizes["small"]
    assert sum_by_source((row.source, row.taken) for row in usage) == pytest.approx(
        targets, abs=0.5
    )
    assert all(row.taken <= 3 * row.size for row in usage)


def test_blocks_contain_sampled_words(mixture, usage):
    blocks = mixture.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert sum_by_source(
        (int(word.split(":")[0]), n) for word, n in word_counts.items()
    ) == +sum_by_source(row[:5:4] for row in usage)
    assert max(word_counts.values()) == 3
    assert sorted(8 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.words) != 16 for block in blocks) <= 3 * len(SOURCE_DOC_COUNTS)
    assert (
        len(
            {
                sum(block.source == "big" for block in blocks if block.shard == shard)
                for shard in range(20)
            }
        )
        > 2
    )


def test_mixture_depends_on_seed_but_not_partitioning(spark, usage):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.tapewise.maxBroadcastBytes", 0)
    docs_df = create_documents_df(session, ROWS[::-1]).repartition(5)
    assert_same_rows(create_mixture(docs_df).usage(), map(tuple, usage))
    assert set(collect_rows(create_mixture(docs_df, seed=1).usage())) != set(
        map(tuple, usage)
    )


def test_document_copy_counts_approximate_source_sampling_rate(mixture, usage):
    mixed_df = mixture.documents()
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.columns[:6] == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "row",
    ]
    assert all(
        abs(copy_counts[row.doc_id] - row.target / row.source_size) < 1
        for row in usage
        if row.size
    )
    assert not any(copy_counts[row.doc_id] for row in usage if not row.size)


def test_includes_duplicate_rows_and_null_ids(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "a b", None, "x")] * 2
        + [(None, "c d", None, "x"), (2, "e f g h i j", None, "y")],
    )
    mixture = Mixture(docs_df, named_weights({"x": 1}))
    assert_same_rows(
        mixture.usage().select("doc_id", "taken"), [(1, 4), (1, 4), (None, 4), (2, 0)]
    )
    assert_same_rows(
        mixture.documents().select("doc_id"), zip([1, 1, 1, 1, None, None])
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_input_without_words_produces_empty_mixture(spark, texts):
    mixture = create_mixture(documents(spark, texts))
    assert_same_rows(mixture.usage(), [(0, 0, 0, 0.0, 0, "web")] * len(texts))
    assert mixture.documents().isEmpty()


def test_permute_index_yields_permutation_for_any_size(spark):
    indexes_df = spark.range(1, 70).selectExpr(
        "id AS n", "explode(sequence(0, id - 1)) AS index"
    )
    permuted_rows = collect_rows(
        indexes_df.select(
            "n", "index", permute_index(col("index"), col("n"), lit("key"))
        )
    )
    assert {(n, new) for n, _, new in permuted_rows} == {
        (n, old) for n, old, _ in permuted_rows
    }
    assert sum(old == new for _, old, new in permuted_rows) < 120


def test_usage_plan_has_no_python_udfs(mixture):
    assert "Python" not in get_query_plan(mixture.usage())
