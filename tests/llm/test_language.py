"""Tests for character n-gram models against the Kneser-Ney formula, and for language identification on unseen text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tapewise.llm.kneser_ney import (
    ALPHABET_SIZE,
    DISCOUNT_LIMITS,
    Windows,
    estimate,
    compute_probabilities,
)
from tapewise.llm.language import train_identifier
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_documents_df,
    with_conflicting_columns,
)

# Three synthetic languages that share an alphabet.
SYLLABLES = {
    "aa": "ka ti ro na se mu".split(),
    "bb": "ak it or an es um".split(),
    "cc": "kra sti mon eu ns".split(),
}


def generate_text(lang: str, seed: int, n_words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (None, generate_text(lang, seed), lang, None)
        for lang in SYLLABLES
        for seed in range(400)
    ]
    rows += [
        (1, None, "aa", None),
        (2, "123", "digits", None),
        (3, "no label", None, None),
        rows[0],
    ]
    labelled_docs = with_conflicting_columns(
        create_documents_df(spark, rows), "draw", "held_back", "chars"
    )
    return train_identifier(labelled_docs, sample_chars=200_000, rejected_share=0.02)


def test_probabilities_match_kneser_ney_formula_and_sum_to_one():
    windows = Windows.of(pa.array([generate_prose(0, 300)]), 3)
    counts = {3: Counter(map(tuple, windows.distinct[windows.numbers].tolist()))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def prob(ngram: tuple) -> float:
        if not ngram:
            return 1 / ALPHABET_SIZE
        freqs = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        next_counts = [
            count for other, count in freqs.items() if other[:-1] == ngram[:-1]
        ]
        if not next_counts:
            return prob(ngram[1:])
        discount = np.clip(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            *DISCOUNT_LIMITS,
        )
        return (
            max(freqs[ngram] - discount, 0)
            + discount * len(next_counts) * prob(ngram[1:])
        ) / sum(next_counts)

    model = estimate(windows.distinct, np.bincount(windows.numbers))
    ngrams = [
        tuple(map(ord, ngram)) for ngram in ("the", " of", "zhe", "thz", "zzz", "  t")
    ]
    assert compute_probabilities([model], np.array(ngrams, np.uint32))[
        0
    ] == pytest.approx(list(map(prob, ngrams)), rel=1e-5)
    all_continuations = np.array(
        [(ord("t"), ord("h"), code_point) for code_point in range(ALPHABET_SIZE)],
        np.uint32,
    )
    assert compute_probabilities([model], all_continuations).sum() == pytest.approx(1)
    assert all((level.grams[1:] > level.grams[:-1]).all() for level in model)


def test_predicts_language_of_unseen_texts_regardless_of_label(spark, identifier):
    rows = [
        (seed, generate_text(lang, seed, 10).upper(), "wrong", lang)
        for lang in SYLLABLES
        for seed in range(1000, 1100)
    ]
    predictions = identifier.predict(create_documents_df(spark, rows)).collect()
    assert all(
        row.lang_pred == row.source and 0.5 < row.score <= 1 for row in predictions
    )
    assert sum(row.rejected for row in predictions) < 0.1 * len(rows)


def test_scores_full_text_and_rejects_unknown_language(spark, identifier):
    texts = [
        f"{generate_text('aa', 1, 20_000)} {generate_text('bb', 2, 60_000)}",
        generate_prose(0, 100),
    ]
    mixed_lang, unknown_lang = (
        identifier.predict(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert mixed_lang.lang_pred == "bb"
    assert unknown_lang.rejected and unknown_lang.lang_pred in SYLLABLES


def test_only_texts_without_letters_are_undetermined_regardless_of_partitioning(
    spark, identifier
):
    texts = [*EDGE_CASE_TEXTS, "12 ?! ́ ²", "one"]
    docs = with_conflicting_columns(documents(spark, texts), "score", "lang_pred")
    coalesced, repartitioned = (
        collect_rows(identifier.predict(df))
        for df in (docs.coalesce(1), docs.repartition(7))
    )
    assert set(coalesced) == set(repartitioned)
    for _, text, _, _, _, score, lang, *_ in coalesced:
        assert (
            (lang == "und") == (score == 0) == (not any(map(str.isalpha, text or "")))
        )


def test_trains_on_one_text_per_language_and_breaks_ties_alphabetically(spark):
    docs = create_documents_df(spark, [(1, "a", "y", None), (2, "a", "x", None)])
    assert_same_rows(
        train_identifier(docs).predict(docs).select("lang_pred", "score"),
        [("x", 0.5)] * 2,
    )


def test_predicts_undetermined_when_training_set_is_empty(spark):
    identifier = train_identifier(documents(spark, []))
    assert_same_rows(
        identifier.predict(documents(spark, ["text"])).select("lang_pred", "score"),
        [("und", 0.0)],
    )
    assert identifier.predict(documents(spark, [])).isEmpty()
