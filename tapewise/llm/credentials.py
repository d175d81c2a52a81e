"""Detect credentials using fixed patterns and statistical randomness tests.

Every long token is run through the tests in ``randomness``. Tokens that are significantly non-random
are treated as ordinary text, and all others are reported. A false discovery is therefore a secret left
in the corpus. The Benjamini-Hochberg procedure controls the false discovery rate over all corpus tokens,
stratified by encoding and power-of-two length class, since the tests gain power with length.

Fitting aggregates a single histogram of p-values. The scan itself needs no shuffle.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline_outer, when

from tapewise.llm.randomness import infer_encoding, randomness_p_value
from tapewise.llm.spans import SPAN_TYPE, Span, find_in_text, redact_spans

BASE_KINDS = ("assign", "access", "hex")
SECRET_NAMES = "password|passwd|secret|token|api_?key"
ASSIGNMENT = re.compile(
    rf"""({SECRET_NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile("[0-9a-f]{24,}")

# Below this length, the randomness tests cannot distinguish a word from a key.
LONG_TOKEN = re.compile("[A-Za-z0-9+/_-]{20,}")
LONG_SEGMENTS = [
    re.compile(f"[A-Za-z0-9{symbols}]{{20,}}") for symbols in ("_-", "+/", "+", "")
]
LEADING_WORDS = re.compile("(?:(?:[A-Z]?[a-z]*|[A-Z]+)[0-9]*[/_-])*+")
PREFILTER_PATTERN = f"{LONG_TOKEN.pattern}|(?i:{SECRET_NAMES})"

# P-values are rounded up to a power of 2 ** (-1 / 8). The grade is the exponent, so a higher grade means less random.
GRADES_PER_HALVING = 8
MAX_GRADE = 64 * GRADES_PER_HALVING
TOKEN_GRADE_TYPE = pa.struct(
    {"encoding": pa.string(), "length_class": pa.int32(), "grade": pa.int32()}
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets in text.

    ``cutoffs`` maps each encoding and length class to the lowest grade at which a token counts as ordinary text.
    Each row is scanned independently, including duplicates. Null or empty text has no spans.
    """

    cutoffs: Mapping[tuple[str, int], int]
    false_discovery_rate: float

    @classmethod
    def fit(
        cls, docs: DataFrame, false_discovery_rate: float = 0.01
    ) -> "SecretScanner":
        """Fit the cutoffs on all long tokens in the corpus."""
        grades = find_in_text(
            lambda text: (result for _, result in _grade_tokens(text)),
            TOKEN_GRADE_TYPE,
            PREFILTER_PATTERN,
        )
        histogram = (
            docs.select(grades.alias("tested"))
            .select(inline_outer("tested"))
            .filter("grade IS NOT NULL")
        )
        histogram = histogram.groupBy(*TOKEN_GRADE_TYPE.names).count()

        stratum = Window.partitionBy("encoding", "length_class")
        rank_fraction = F.sum("count").over(stratum.orderBy(desc("grade"))) / F.sum(
            "count"
        ).over(stratum)
        is_significant = (
            F.pow(2.0, -col("grade") / GRADES_PER_HALVING)
            <= false_discovery_rate * rank_fraction
        )
        cutoffs = histogram.withColumn(
            "cutoff", when(is_significant, col("grade")).otherwise(MAX_GRADE + 1)
        )
        min_cutoffs = (
            cutoffs.groupBy("encoding", "length_class").agg(F.min("cutoff")).collect()
        )
        return cls(
            {(encoding, length): cutoff for encoding, length, cutoff in min_cutoffs},
            false_discovery_rate,
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``spans``, sorted by start and then by type: ``assign``, ``access``, ``hex``, ``random``."""
        return docs.withColumn(
            "spans", find_in_text(self.spans, SPAN_TYPE, PREFILTER_PATTERN)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each detected span with its type in brackets, preserving all rows and columns."""
        return redact_spans(docs, self.spans, PREFILTER_PATTERN)

    def spans(self, text: str) -> list[Span]:
        """Return the spans of fixed-pattern matches, plus any random-looking tokens they do not fully cover."""
        spans = list(_find_base_spans(text))
        is_covered = bytearray(len(text))
        for _, start, end, _ in spans:
            is_covered[start:end] = b"\1" * (end - start)
        # Strata not seen during fitting fall back to the single-test threshold.
        default_cutoff = math.ceil(
            -GRADES_PER_HALVING * math.log2(self.false_discovery_rate)
        )
        for (start, end), (encoding, length_class, grade) in _grade_tokens(text):
            if (
                grade < self.cutoffs.get((encoding, length_class), default_cutoff)
                and 0 in is_covered[start:end]
            ):
                spans.append(("random", start, end, False))
                is_covered[start:end] = b"\1" * (end - start)
        return sorted(spans, key=lambda span: span[1])


def _find_base_spans(text: str) -> Iterator[Span]:
    assignments = (
        match
        for match in ASSIGNMENT.finditer(text)
        if len(match[2]) >= MIN_ASSIGNED_CHARS
    )
    for kind, matches in zip(
        BASE_KINDS, (assignments, ACCESS_KEY.finditer(text), HEX_KEY.finditer(text))
    ):
        yield from ((kind, *match.span(), True) for match in matches)


def _grade_tokens(text: str) -> Iterator[tuple[tuple[int, int], tuple[str, int, int]]]:
    """Yield the span of each long token with its encoding, length class and grade.

    A path or prefix can make an embedded key look non-random. Each match is therefore tested whole, if it fits one
    encoding, and also as long segments, each with its own encoding. Enclosing tokens are yielded before nested ones.
    """
    for match in LONG_TOKEN.finditer(text):
        # Keys can contain separators too, so also test the remainder after any leading plain words.
        starts = set(LEADING_WORDS.match(text, *match.span()).span())
        segments = {
            m.span()
            for pos in starts
            for regex in LONG_SEGMENTS
            for m in regex.finditer(text, pos, match.end())
        }
        for start, end in sorted(segments, key=lambda span: (span[0], -span[1])):
            token = text[start:end]
            encoding = infer_encoding(token)
            p_value = max(
                randomness_p_value(token, encoding),
                2.0 ** (-MAX_GRADE / GRADES_PER_HALVING),
            )
            yield (start, end), (
                encoding,
                len(token).bit_length(),
                int(-GRADES_PER_HALVING * math.log2(p_value)),
            )
