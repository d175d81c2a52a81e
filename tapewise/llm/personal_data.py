"""Detect personal data (PII) using weak supervision, with no hand-labelled spans.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts the
distinct combinations of kind, votes and shape, which have bounded cardinality. Expectation-maximisation
estimates each labeler's reliability from these counts, and a span classifier is trained on the resulting
soft labels. The classifier also uses shape features, which the labelers do not. Scanning needs no shuffle.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer

from tapewise.llm.labelers import (
    PREFILTER_PATTERN,
    KIND_NAMES,
    LABELERS,
    Candidate,
    find_candidates,
)
from tapewise.llm.spans import SPAN_TYPE, Span, find_in_text, redact_spans
from tapewise.llm.weak_supervision import LabelModel, fit_classifier

# Span shape features: long, short, contains a space, contains separator punctuation, same character four times in a row.
SHAPE_PATTERNS = tuple(
    map(re.compile, ("^.{25}", "^.{0,8}$", " ", "[().-]", r"(.)\1\1\1"))
)


@dataclass(frozen=True)
class PersonalDataScanner:
    """Detects emails, IP addresses, card numbers, phone numbers, SSNs, IBANs, street addresses and names.

    Every row gets its own result, including duplicates. Null or empty text has no spans.
    """

    reliabilities: dict[str, float]
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "PersonalDataScanner":
        """Fit on all candidate spans in ``docs``. If there are none, every labeler keeps its prior reliability."""
        features_col = find_in_text(
            lambda text: map(_features, find_candidates(text)),
            pa.list_(pa.int8()),
            PREFILTER_PATTERN,
        )
        spans = docs.select(features_col.alias("described")).select(
            explode_outer("described").alias("features")
        )
        feature_counts = sorted(
            spans.filter("features IS NOT NULL").groupBy("features").count().collect()
        )

        group_ends = np.cumsum([len(LABELERS), len(KIND_NAMES), len(SHAPE_PATTERNS)])
        features = np.array([vector for vector, _ in feature_counts], float).reshape(
            -1, group_ends[-1]
        )
        counts = np.array([count for _, count in feature_counts], float)
        votes, kinds, _ = np.hsplit(features, group_ends[:-1])
        label_model = LabelModel.fit(votes, kinds, counts)
        prior = np.append(label_model.log_odds(), np.zeros(len(SHAPE_PATTERNS)))
        reliabilities = {
            labeler.__name__: float(reliability)
            for labeler, reliability in zip(LABELERS, label_model.reliability)
        }
        return cls(
            reliabilities,
            fit_classifier(
                features, label_model.posterior(votes, kinds), counts, prior
            ),
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``spans`` column, sorted by kind (in ``KIND_NAMES`` order) and then by start offset."""
        return docs.withColumn(
            "spans", find_in_text(self.spans, SPAN_TYPE, PREFILTER_PATTERN)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace every detected span with its kind in brackets, preserving all rows and columns."""
        return redact_spans(docs, self.spans, PREFILTER_PATTERN)

    def spans(self, text: str) -> list[Span]:
        """Return all base spans, plus other candidates the classifier accepts, resolving overlaps by highest score."""
        scored = [
            (
                np.inf if candidate.is_base else self.weights @ _features(candidate),
                candidate,
            )
            for candidate in find_candidates(text)
        ]
        spans, covered_mask = [], bytearray(len(text))
        for log_odds, candidate in sorted(scored, key=lambda pair: -pair[0]):
            if (
                log_odds == np.inf
                or log_odds > 0
                and 1 not in covered_mask[candidate.start : candidate.end]
            ):
                covered_mask[candidate.start : candidate.end] = b"\1" * (
                    candidate.end - candidate.start
                )
                spans.append(
                    (
                        candidate.kind.name,
                        candidate.start,
                        candidate.end,
                        candidate.is_base,
                    )
                )
        return sorted(spans, key=lambda span: (KIND_NAMES.index(span[0]), span[1]))


def _features(candidate: Candidate) -> list[int]:
    """Build the feature vector: labeler votes, one-hot encoded kind and shape features."""
    return [
        *(labeler(candidate) for labeler in LABELERS),
        *(int(name == candidate.kind.name) for name in KIND_NAMES),
        *(int(bool(pattern.search(candidate.value))) for pattern in SHAPE_PATTERNS),
    ]
