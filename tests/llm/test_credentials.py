"""Tests for the secret scanner. All keys and passwords here are synthetic test data."""

import random

import pytest

from tapewise.llm.credentials import SecretScanner
from tapewise.llm.randomness import (
    ALPHABETS,
    run_randomness_tests,
    chi_squared_tail,
    infer_encoding,
    randomness_p_value,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import base_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_documents_df,
    with_conflicting_columns,
)

NON_SECRET_STRINGS = [
    "Donaudampfschifffahrtsgesellschaft",
    "internationalizations",
    "AbstractSingletonProxyFactoryBean",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "/usr/local/share/applications/editor",
    "a-long-article-title-about-the-2024-season",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "aB3aB3aB3aB3aB3aB3aB3aB3aB3",
    "-" * 60,
]


def generate_random_keys(count: int) -> list[str]:
    rng = random.Random(0)
    key_formats = [
        (alphabet, length) for alphabet in ALPHABETS.values() for length in (22, 40, 90)
    ]
    return [
        "".join(rng.choices(alphabet, k=length))
        for alphabet, length in key_formats * count
    ]


@pytest.fixture(scope="module")
def scanner(spark):
    texts = [*generate_random_keys(50), *NON_SECRET_STRINGS * 50, *EDGE_CASE_TEXTS]
    return SecretScanner.fit(
        with_conflicting_columns(documents(spark, texts), "tested", "grade")
    )


def test_detects_nearly_all_random_keys_without_keyword_context(scanner):
    keys = generate_random_keys(50)
    found = [
        [span[1:3] for span in scanner.spans(f"use {key}.")] == [(4, 4 + len(key))]
        for key in keys
    ]
    assert sum(found) >= 0.98 * len(keys)


@pytest.mark.parametrize(
    "text",
    [*NON_SECRET_STRINGS, generate_prose(0, 500)],
    ids=range(len(NON_SECRET_STRINGS) + 1),
)
def test_ignores_long_words_identifiers_and_paths(scanner, text):
    assert scanner.spans(text) == []


@pytest.mark.parametrize(
    "prefix",
    ["hooks.example.com/services/incoming/webhooks/", "key-", "live_", "a/b/my-key_"],
)
@pytest.mark.parametrize(("encoding", "length"), [("base62", 24), ("base36", 32)])
def test_detects_key_after_path_or_prefix(scanner, prefix, encoding, length):
    rng = random.Random(3)
    texts = [
        prefix + "".join(rng.choices(ALPHABETS[encoding], k=length))
        for _ in range(1000)
    ]
    found = [
        any(
            pos <= len(prefix) and end == len(text)
            for _, pos, end, _ in scanner.spans(text)
        )
        for text in texts
    ]
    assert sum(found) >= 0.98 * len(texts)


def test_fit_counts_segments_under_their_own_encoding(spark):
    key = "".join(random.Random(4).choices(ALPHABETS["base36"], k=32))
    docs = documents(spark, [f"example.com/api/{key}/status"])
    scanner = SecretScanner.fit(docs)
    assert set(scanner.cutoffs) == {("base64", 6), ("base36", 6)}
    assert scanner.redact(docs).first().text == "example.com/api/[RANDOM]/status"


def test_cutoffs_match_benjamini_hochberg(spark):
    rng = random.Random(1)
    tokens = [
        "F" + "".join(rng.choices("0123456789ABCDEF", [bias] + [1] * 15, k=39))
        for bias in [1, 4, 9] * 100
    ]
    p_values = sorted(randomness_p_value(token, "upper_hex") for token in tokens)
    n_non_random = max(
        rank
        for rank, p_value in enumerate(p_values, 1)
        if p_value <= 0.1 * rank / len(tokens)
    )
    scanner = SecretScanner.fit(documents(spark, tokens), false_discovery_rate=0.1)
    assert list(scanner.cutoffs) == [("upper_hex", 6)]
    assert (
        n_non_random - 6
        <= sum(not scanner.spans(token) for token in tokens)
        <= n_non_random
    )


def test_base_spans_match_reference_regexes(spark, scanner):
    rng = random.Random(2)
    parts = [
        *"\"' =:\n\U0001f600",
        "Token",
        "toKen",
        "API_KEY=",
        "secret: ",
        "AKIA",
        "ABCD1234",
        "deadbeef0123",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(1500)] + EDGE_CASE_TEXTS
    for text, spans in collect_rows(
        scanner.scan(with_conflicting_columns(documents(spark, texts), "spans")).select(
            "text", "spans"
        )
    ):
        assert [
            tuple(span.values())[:3] for span in spans if span["is_base"]
        ] == base_secrets(text)


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark, scanner):
    rows = [(1, f'a token = "{"9f" * 20}" b', None, None)] * 2 + [
        (None, None, "en", "web"),
        (3, "token", None, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "spans")
    redacted = scanner.redact(docs)
    assert redacted.schema.simpleString() == docs.schema.simpleString()
    assert_same_rows(
        redacted.select("text", "n_chars"),
        [('a [ASSIGN]" b', 13)] * 2 + [(None, 0), ("token", 5)],
    )
    assert scanner.scan(redacted).filter("size(spans) > 0").isEmpty()


def test_scanner_fitted_on_empty_corpus_classifies_tokens_independently(spark):
    scanner = SecretScanner.fit(documents(spark, []))
    assert [
        span[0]
        for span in scanner.spans(
            f"{NON_SECRET_STRINGS[0]} {generate_random_keys(1)[-2]}"
        )
    ] == ["random"]
    assert scanner.scan(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("test", "token"),
    [
        ("symbols", "3b3bb33b3b33bb3b" * 2),
        ("runs", "0819" + "2a3b4c5d6e7f" * 3),
        ("serial_correlation", ALPHABETS["hex"] * 3),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(test, token):
    assert run_randomness_tests(token, infer_encoding(token))[test] < 1e-4


@pytest.mark.parametrize(
    ("statistic", "degrees"), [(3.841, 1), (5.991, 2), (24.996, 15), (82.529, 63)]
)
def test_chi_squared_tail_at_five_percent_critical_values(statistic, degrees):
    assert chi_squared_tail(statistic, degrees) == pytest.approx(0.05, abs=1e-4)
