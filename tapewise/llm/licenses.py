"""Detect each file's licence from its text, falling back to the nearest licence file up the directory tree.

A header is any line, sentence or paragraph that mentions licences or rights, anywhere in the file.
Each is encoded as a sparse TF-IDF vector of unigrams and bigrams, and its cosine similarity to the templates
is computed with an inverted index. Standard licence texts are matched paragraph by paragraph, regardless
of formatting. Inheritance is resolved with a single join of the distinct directories to their ancestors.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    explode,
    expr,
    get,
    greatest,
    lit,
    max_by,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from tapewise.llm.documents import materialize_for_skew_join
from tapewise.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TITLE_VARIANTS,
    STANDARD_TEXTS,
    TEMPLATES,
)
from tapewise.llm.spans import find_in_text
from tapewise.sources.scratch import materialize

# Matches names such as LICENSE, COPYING.LESSER and MIT-LICENSE.txt. Code and data files with such names are excluded.
LICENSE_FILE_PATTERN = (
    r"(?i)^([a-z0-9.]+[_-])?(licen[sc]e|copying|unlicense)([._-].*)?$"
)
CODE_FILE_PATTERN = r"(?i)\.(c|cc|cpp|cs|css|go|h|hpp|java|js|json|jsx|kt|php|pl|py|rb|rs|scala|sh|sql|swift|ts|tsx|xml|ya?ml)$"

HEADER_CUE_PATTERN = (
    "(?i)licen[sc]|copyright|rights|permission|redistribut|public|commons|cc.by"
)
TERM_PATTERN = "[a-z0-9]+"

# Paragraphs are separated by lines without a letter or digit, such as blank comment lines.
PARAGRAPH_BREAK = re.compile(r"\n[^\w\n]*+(?=\n)")
SENTENCE_BREAK = re.compile(r"[.!?]\s+(?=[A-Z])")

# Fraction of a paragraph's word trigrams required for a match. Low because copyright holders insert their own names.
MIN_PARAGRAPH_SHARE = 1 / 3

LICENSE_MATCH_TYPE = pa.struct({"license": pa.string(), "similarity": pa.float64()})


class StandardTextMatcher:
    """Match full licence texts by the word trigrams of each paragraph, ignoring line breaks and comment markers."""

    def __init__(self, texts: Mapping[str, str], min_share: float):
        self.min_share = min_share
        self.paragraphs = {
            name: [*map(_extract_trigrams, PARAGRAPH_BREAK.split(text))]
            for name, text in texts.items()
        }
        self.triples = {
            name: set().union(*paragraphs)
            for name, paragraphs in self.paragraphs.items()
        }

    def held_in(self, text: str) -> dict[str, float]:
        """Return the licences whose standard text appears in ``text``, each with the fraction of trigrams matched.

        Paragraphs shared by related licences are attributed to the licence that covers the most of the text.
        """
        trigrams = _extract_trigrams(text)
        coverage = {}
        covered = set()
        matches = {
            name: self._found(name, trigrams)
            for name in self.triples
            if self._is_enough(name, trigrams)
        }
        for name in sorted(
            matches,
            key=lambda name: (-len(matches[name]), len(self.triples[name]), name),
        ):
            if self._is_enough(name, matches[name]) and 2 * len(
                matches[name] - covered
            ) > len(matches[name]):
                covered |= matches[name]
                coverage[_resolve_license_by_title(name, text)] = len(
                    matches[name]
                ) / len(self.triples[name])
        return coverage

    def _is_enough(self, name: str, trigrams: set) -> bool:
        return len(self.triples[name] & trigrams) >= self.min_share * len(
            self.triples[name]
        )

    def _found(self, name: str, trigrams: set) -> set:
        overlaps = (
            (paragraph & trigrams, len(paragraph))
            for paragraph in self.paragraphs[name]
        )
        return set().union(
            *(
                overlap
                for overlap, total in overlaps
                if len(overlap) >= MIN_PARAGRAPH_SHARE * total
            )
        )


class TemplateMatcher:
    """Match text to licence templates using unit TF-IDF vectors. Document frequency is counted per licence."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        min_similarity: float = 0.6,
    ):
        self.min_similarity = min_similarity
        texts = {
            name: text for name, text in STANDARD_TEXTS.items() if name in templates
        }
        self.standard_texts = StandardTextMatcher(texts, min_similarity)
        with_spdx_tags = {
            name: [*texts, f"SPDX-License-Identifier: {name}"]
            for name, texts in templates.items()
        }
        template_terms = [
            (name, _count_terms(text))
            for name, texts in sorted(with_spdx_tags.items())
            for text in texts
        ]
        doc_freqs = Counter(
            term
            for _, term in {
                (name, term) for name, terms in template_terms for term in terms
            }
        )
        self.rarity = {
            term: 1 + math.log((1 + len(templates)) / (1 + count))
            for term, count in doc_freqs.items()
        }
        self.unknown_rarity = max(self.rarity.values())

        self.names = [name for name, _ in template_terms]
        self.index = defaultdict(list)
        for template_id, (_, terms) in enumerate(template_terms):
            for term, weight in self._unit_vector(terms).items():
                self.index[term].append((template_id, weight))

    def best_match(self, passage: str) -> tuple[str | None, float]:
        """Return the licence and cosine similarity of the closest template. Ties are broken by licence name."""
        similarities = defaultdict(float)
        for term, weight in self._unit_vector(_count_terms(passage)).items():
            for template_id, template_weight in self.index.get(term, ()):
                similarities[template_id] += weight * template_weight
        best_id = max(sorted(similarities), key=similarities.get, default=None)
        return (
            (None, 0.0)
            if best_id is None
            else (self.names[best_id], min(similarities[best_id], 1.0))
        )

    def notices(self, text: str) -> list[tuple[str, float]]:
        """Return the licences detected in ``text``, each with its best similarity, in order of precedence."""
        matches = self.standard_texts.held_in(text)
        for passage in _extract_headers(text):
            name, similarity = self.best_match(passage)
            if similarity >= max(self.min_similarity, matches.get(name, 0)):
                matches[name] = similarity
        return sorted(
            matches.items(),
            key=lambda notice: (
                notice[0] == ALL_RIGHTS_RESERVED,
                -round(notice[1], 9),
                notice[0],
            ),
        )

    def _unit_vector(self, terms: Counter) -> dict[str, float]:
        weights = {
            term: (1 + math.log(n)) * self.rarity.get(term, self.unknown_rarity)
            for term, n in terms.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def scan_licenses(
    files: DataFrame, matcher: TemplateMatcher | None = None
) -> DataFrame:
    """Return one row per row of ``files``, which must have ``doc_id``, a slash-separated ``path`` and ``text``.

    ``license`` is the licence detected in the text, falling back to the nearest recognised licence file in the
    same or an ancestor directory, or null if there is none. ``inherited_from`` is that licence file's path.
    ``similarity`` is the cosine similarity of the match, or the fraction of the standard text matched.
    ``stated`` lists all licences detected in the text itself.
    If a directory has several licence files, the highest similarity wins, with ties broken by path.
    A null path inherits no licence, a null text has no matches, and other columns are ignored.
    """
    matcher = matcher or TemplateMatcher()
    notices = find_in_text(
        matcher.notices, LICENSE_MATCH_TYPE, HEADER_CUE_PATTERN
    ).alias("notices")
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    directory = F.slice(segments, 1, greatest(size(segments) - 1, lit(0)))
    scanned = materialize(
        files.select("doc_id", col("path").cast("string"), notices)
    ).withColumns(
        {
            "directory": _join_path(directory),
            "name": try_element_at(segments, lit(-1)),
            "own": get("notices", 0),
        }
    )

    inherits = col("own").isNull()
    return scanned.join(
        materialize_for_skew_join(_resolve_directory_licenses(scanned)),
        "directory",
        "left",
    ).select(
        "doc_id",
        "path",
        *(
            when(inherits, col(name)).otherwise(col("own")[name]).alias(name)
            for name in LICENSE_MATCH_TYPE.names
        ),
        when(inherits, col("granted_in")).alias("inherited_from"),
        col("notices")["license"].alias("stated"),
    )


def _resolve_directory_licenses(scanned: DataFrame) -> DataFrame:
    """Return the ``license``, ``similarity`` and path (``granted_in``) of the nearest licence file per ``directory``.

    Directories with no licence file at or above them are omitted.
    """
    candidate = struct(
        (-col("own.similarity")).alias("unlikeness"),
        col("path").alias("granted_in"),
        "own.*",
    )
    name = col("name")
    license_files = scanned.filter(
        col("own").isNotNull()
        & name.rlike(LICENSE_FILE_PATTERN)
        & ~name.rlike(CODE_FILE_PATTERN)
    )
    dir_licenses = materialize_for_skew_join(
        license_files.groupBy(col("directory").alias("ancestor")).agg(
            F.min(candidate).alias("grant")
        )
    )

    directories = scanned.select("directory").filter("directory IS NOT NULL").distinct()
    depths = explode(sequence(lit(0), regexp_count("directory", lit("/")))).alias(
        "depth"
    )
    ancestor = expr("substring_index(directory, '/', depth + 1)")
    ancestors = directories.select("*", depths).withColumn("ancestor", ancestor)
    nearest = (
        ancestors.join(dir_licenses, "ancestor")
        .groupBy("directory")
        .agg(max_by("grant", "depth").alias("grant"))
    )
    return nearest.select(
        "directory", "grant.license", "grant.similarity", "grant.granted_in"
    )


def _join_path(segments: Column) -> Column:
    """Join segments into a directory path such as ``/a/b``. The root directory is the empty string."""
    return array_join(array_prepend(segments, ""), "/")


def _extract_headers(text: str) -> Iterator[str]:
    passages = {
        *text.split("\n"),
        *SENTENCE_BREAK.split(text),
        *PARAGRAPH_BREAK.split(text),
        text,
    }
    return filter(re.compile(HEADER_CUE_PATTERN).search, passages)


def _resolve_license_by_title(name: str, text: str) -> str:
    """Return the variant of licence ``name`` whose title appears in ``text``, or ``name`` if there is none."""

    def normalize(passage: str) -> str:
        return " ".join(re.findall(TERM_PATTERN, passage.lower()))

    return next(
        (
            variant
            for variant, title in TITLE_VARIANTS.get(name, {}).items()
            if normalize(title) in normalize(text)
        ),
        name,
    )


def _extract_trigrams(passage: str) -> set[tuple[str, str, str]]:
    """Return the set of word trigrams, ignoring numbers because only some copies number their clauses."""
    words = re.findall("[a-z]+", passage.lower())
    return set(zip(words, words[1:], words[2:]))


def _count_terms(passage: str) -> Counter:
    words = re.findall(TERM_PATTERN, passage.lower())
    return Counter([*words, *map(" ".join, pairwise(words))])
