"""Tests for the personal data (PII) scanner. All names, numbers and addresses are fictional."""

import random

import numpy as np
import pytest

from tapewise.llm.labelers import find_candidates
from tapewise.llm.personal_data import PersonalDataScanner
from tapewise.llm.weak_supervision import LabelModel, fit_classifier, sigmoid
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import base_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_documents_df,
    with_conflicting_columns,
)

PII_CASES = [
    ("Write to {} today.", "email", "jo.doe@example.org"),
    ("Write to {} today.", "email", "jo [at] example [dot] org"),
    ("It came from {}.", "ip", "192.0.2.17"),
    ("Paid with {}.", "card", "4111 1111 1111 1111"),
    ("My card is {}, I think.", "card", "4111 1111 1111 1112"),
    ("Try {} later.", "phone", "+1 (202) 555-0143"),
    ("Please call {} later.", "phone", "(202) 555-0143"),
    ("Their SSN is {}.", "ssn", "123-45-6789"),
    ("Pay into {} soon.", "iban", "GB82 WEST 1234 5698 7654 32"),
    ("They live at {} now.", "street", "12 Example Street"),
    ("We met {} there.", "name", "Maria Schmidt"),
    ("We met {} there.", "name", "Dr. Quillfeather"),
]
NON_PII_TEXTS = [
    "Upgrade to version 10.300.2.1 now.",
    "See order 9780306406158123 and ISBN 978-0-306-40615-7.",
    "It ran from 1914-1918 and cost 12 500 in all.",
    "The General Public License was read in New York, by the Grand Canal.",
    "Invoice 000-12-3456 is due on 2024-05-06.",
]


@pytest.fixture(scope="module")
def scanner(spark):
    texts = [*(text.format(value) for text, _, value in PII_CASES), *NON_PII_TEXTS] * 20
    return PersonalDataScanner.fit(
        with_conflicting_columns(
            documents(spark, [*texts, *EDGE_CASE_TEXTS]), "features", "described"
        )
    )


@pytest.mark.parametrize(("text", "kind", "value"), PII_CASES)
def test_detects_pii(scanner, text, kind, value):
    text = text.format(value)
    assert [
        (detected_kind, text[start:end])
        for detected_kind, start, end, _ in scanner.spans(text)
    ] == [(kind, value)]


@pytest.mark.parametrize(
    "text", [*NON_PII_TEXTS, generate_prose(0, 500)], ids=range(len(NON_PII_TEXTS) + 1)
)
def test_ignores_non_pii_text(scanner, text):
    assert scanner.spans(text) == []


def test_base_spans_match_reference_patterns_and_prefilter_drops_no_spans(
    spark, scanner
):
    rng = random.Random(0)
    fragments = [
        *"@@..._-+ (é\U0001f600",
        "a",
        "0",
        "1.2",
        "255",
        "256",
        "4111",
        "1111",
        "a@b.c",
        "+1 202",
        "Jo Li",
    ]
    texts = [
        "".join(rng.choices(fragments, k=40)) for _ in range(1500)
    ] + EDGE_CASE_TEXTS[:-2]
    texts += [text.format(value) for text, _, value in PII_CASES]
    for text, spans in collect_rows(
        scanner.scan(with_conflicting_columns(documents(spark, texts), "spans")).select(
            "text", "spans"
        )
    ):
        detected_spans = [tuple(span.values()) for span in spans]
        assert detected_spans == scanner.spans(text or "")
        assert [span[:3] for span in detected_spans if span[3]] == base_personal_data(
            text
        )


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "1.", "a.", "Ab ", "+1 ", "("])
def test_repetitive_input_avoids_quadratic_runtime(unit):
    assert "x@y.org" in [
        candidate.value
        for candidate in find_candidates(f"{unit * 200_000} [at] ; x@y.org")
    ]


def test_redaction_replaces_spans_and_preserves_other_data(spark, scanner):
    rows = [(1, "\U0001f600 jo@example.org, 192.0.2.1", "en", None)] * 2 + [
        (None, None, None, "web")
    ]
    redacted_df = scanner.redact(create_documents_df(spark, rows))
    assert_same_rows(
        redacted_df,
        [(1, "\U0001f600 [EMAIL], [IP]", "en", None, 15)] * 2
        + [(None, None, None, "web", 0)],
    )


def test_fit_on_empty_corpus_keeps_priors(spark):
    scanner = PersonalDataScanner.fit(documents(spark, []))
    assert set(scanner.reliabilities.values()) == {0.85}
    assert scanner.scan(documents(spark, [])).isEmpty()


def test_weak_supervision_recovers_reliabilities_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    reliability = np.array([0.97, 0.85, 0.6, 0.6, 0.55])
    true_labels = np.where(rng.random(20_000) < 0.4, 1, -1)
    votes = (
        true_labels[:, None]
        * np.where(rng.random((20_000, 5)) < reliability, 1, -1)
        * (rng.random((20_000, 5)) < 0.8)
    )
    unique_votes, inverse_indexes, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    group = np.ones((len(unique_votes), 1))
    label_model = LabelModel.fit(unique_votes, group, counts)
    assert [*label_model.reliability, *label_model.base_rate] == pytest.approx(
        [*reliability, 0.4], abs=0.03
    )

    features = np.hstack([unique_votes, group])
    weights = fit_classifier(
        features, label_model.posterior(unique_votes, group), counts, np.zeros(6)
    )
    model_preds = sigmoid(features @ weights)[inverse_indexes] > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (
        np.mean(model_preds == (true_labels > 0))
        > np.mean(majority_preds == (true_labels > 0)) + 0.05
    )
