"""Assess document quality using simple counts and histogram distances from language references.

Each text has two histograms: one over character classes, and one over a language's most common
words, with a single bin for all other words. Each is compared with the nearest language reference
by Jensen-Shannon distance, which ranges from 0 to 1. The first detects symbol noise and all-caps
text; the second detects keyword lists, which lack stop words.

Uses only DataFrame functions. Scoring takes one pass, after an initial pass that counts the words
of all documents in languages without a built-in reference.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    array_prepend,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract,
    regexp_replace,
    row_number,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tapewise.functions.numeric import or_zero
from tapewise.llm.documents import BLANKS, WORD, sanitize_text, split_words
from tapewise.llm.language_references import PROSE_REFERENCES, LanguageReference
from tapewise.operators.joins import broadcast_if_small
from tapewise.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# The first two character classes are lowercase or caseless letters, and whitespace. The last is a catch-all.
PLAIN_CHARACTERS = rf"[{BLANKS}\p{{Ll}}\p{{Lo}}\p{{Lm}}\p{{M}}]+"
CHAR_CLASS_PATTERNS = (r"[\p{Lu}\p{Lt}]+", r"\p{N}+", r"[\p{P}&&[^#*%&@/_\\]]+")
NUM_CHAR_CLASSES = len(CHAR_CLASS_PATTERNS) + 3

# A common word also matches when uppercase, capitalised or followed by one of these characters.
TRAILING_PUNCTUATION = ".,;:!?"
MAX_LANGUAGES = 1000

NUM_COMMON_WORDS = 20
MIN_REFERENCE_WORDS = 1000
LEARNED_REFERENCE_TYPE = "struct<class_shares: array<double>, words: array<string>, word_shares: array<double>>"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum distances for long texts, with tolerances for short ones.

    A histogram with fewer than ``min_chars`` or ``min_words`` samples is not checked. Otherwise, the squared
    distance may exceed the squared threshold by ``noise * bins / samples`` to allow for sampling noise.
    The two ratios of squared distance to allowed value must also sum to at most ``together``.
    """

    char_distance: float = 0.2
    word_distance: float = 0.28
    min_chars: int = 200
    min_words: int = 50
    char_noise: float = 1.5
    word_noise: float = 0.3
    together: float = 1.5


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, counts, quality flags and distances for every input row, including duplicates.

    ``word_chars`` counts the characters in words, ``n_dup_lines`` the non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` the words covered by 5-grams that occur more than once.
    ``base_failed`` flags texts with under 10 words (including null and empty texts) or over 20% repeated words.
    ``kept`` requires passing these base rules and having both distances within the thresholds.

    Every document is compared with all ``references``. By default these are the built-in references, and every
    other ``lang`` gets one learned from, and applied only to, its own documents. A tag such as ``en-US`` matches ``en``.
    A named language left without a reference has a null ``word_distance``, but its character distance is still checked.
    """
    result_cols = "base_failed", "kept", "char_distance", "word_distance"
    return _apply_quality_rules(
        docs.select("doc_id", "text", "lang"), references, thresholds
    ).select("row.doc_id", *COUNT_COLUMNS, *result_cols)


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the input rows that ``assess_quality`` marks as ``kept``, with all columns unchanged."""
    return (
        _apply_quality_rules(docs, references, thresholds)
        .filter("kept")
        .select("row.*")
    )


def learn_references(
    docs: DataFrame,
    common_words: int = NUM_COMMON_WORDS,
    min_words: int = MIN_REFERENCE_WORDS,
) -> list[LanguageReference]:
    """Learn a reference for each ``lang`` from the documents that pass the base rules and look like prose.

    Prose has few symbols and mostly lowercase or caseless letters. Null languages and languages with
    fewer than ``min_words`` words of prose are skipped.
    """
    rows = _aggregate_references(docs, common_words, min_words).take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"the lang column names more than {MAX_LANGUAGES} languages")
    return [
        LanguageReference(lang, ref.class_shares, dict(zip(ref.words, ref.word_shares)))
        for lang, ref in sorted(rows)
    ]


def jensen_shannon(shares: Column, others: Column) -> Column:
    """Compute the Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def divergence_term(p: Column, q: Column) -> Column:
        return sum(
            when(share > 0, share * log2(2 * share / (p + q))).otherwise(0.0)
            for share in (p, q)
        )

    return sqrt(
        greatest(
            _total(zip_with(shares, others, divergence_term), "double") / 2, lit(0.0)
        )
    )


def _aggregate_references(
    docs: DataFrame, common_words: int, min_words: int
) -> DataFrame:
    """Return one row per ``lang``, with its learned reference in ``own``.

    Character class counts are summed only on each text's first word, so one pass counts both words and classes.
    """
    is_prose = "lang IS NOT NULL AND NOT base_failed AND 10 * n_symbols <= n_words AND 2 * classes[0] > word_chars"
    words = (
        _compute_text_metrics(docs)
        .filter(is_prose)
        .select("lang", "classes", posexplode("words").alias("place", "word"))
    )
    class_cols = [f"class{i}" for i in range(NUM_CHAR_CLASSES)]
    class_sums = (
        F.sum(when(col("place") == 0, col("classes")[i])).alias(name)
        for i, name in enumerate(class_cols)
    )
    word_counts = materialize(
        words.groupBy("lang", _normalise_word(col("word")).alias("word")).agg(
            expr("count(*) n"), *class_sums
        )
    )
    totals = word_counts.groupBy("lang").agg(
        F.sum("n").alias("n_words"), array(*map(F.sum, class_cols)).alias("classes")
    )

    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word"))
    ranked = word_counts.filter(col("word").rlike(r"^[\p{L}\p{M}]+\z")).withColumn(
        "rank", rank
    )
    word_list = sort_array(collect_list(struct("word", "n"))).alias("commonest")
    top_words = (
        ranked.filter(col("rank") <= common_words).groupBy("lang").agg(word_list)
    )

    class_shares = transform("classes", lambda n: n / _total(col("classes")))
    reference = struct(
        class_shares,
        "commonest.word",
        transform("commonest.n", lambda n: n / col("n_words")),
    )
    lang_stats = totals.filter(col("n_words") >= min_words).join(top_words, "lang")
    return lang_stats.select(
        "lang", reference.cast(LEARNED_REFERENCE_TYPE).alias("own")
    )


def _compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each input ``row`` with its ``words``, count metrics and character class counts (``classes``)."""
    df = docs.select(
        struct("*").alias("row"),
        col("lang").cast("string"),
        sanitize_text().alias("text"),
    )
    text_cols = {
        "words": split_words("text"),
        "n_chars": length("text"),
        "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
        # The ASCII pattern removes most characters several times faster than the full Unicode pattern would.
        "marked": regexp_replace(
            regexp_replace("text", "[a-z ]+", ""), PLAIN_CHARACTERS, ""
        ),
    }
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_matching_chars("marked", SYMBOL_PATTERN),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("repeats")),
    }
    df = _with_repeats(df.withColumns(text_cols)).withColumns(
        {name: n.cast("long") for name, n in counts.items()}
    )

    pattern_counts = [
        _count_matching_chars("marked", pattern) for pattern in CHAR_CLASS_PATTERNS
    ]
    n_letters = col("word_chars") - length("marked")
    n_whitespace = col("n_chars") - col("word_chars")
    class_counts = array(
        n_letters, n_whitespace, *pattern_counts, length("marked") - sum(pattern_counts)
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return df.withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive,
            "classes": class_counts,
        }
    )


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start positions of the n-grams that occur more than once.

    Each n-gram is identified by a 64-bit hash, built from the hashes of two shorter n-grams that cover it.
    Most texts have no repeats and skip the sort.
    """
    df = df.withColumn("window", transform("words", lambda word: xxhash64(word)))
    width = 1
    while shift := min(width, REPEAT_WINDOW - width):
        count = greatest(size("window") - shift, lit(0))
        slices = (F.slice("window", start, count) for start in (1, 1 + shift))
        df = df.withColumn("window", zip_with(*slices, lambda a, b: xxhash64(a, b)))
        width = width + shift
    df = df.withColumn("start", sequence(lit(1), size("window")))
    has_repeats = size(array_distinct("window")) < size("window")
    df = df.withColumn(
        "by_window", when(has_repeats, sort_array(arrays_zip("window", "start")))
    )

    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            get("by_window", index + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

    return _with_columns_evaluated_once(
        df,
        repeats=coalesce(
            sort_array(F.filter("by_window", is_duplicate)["start"]), array()
        ),
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    return _total(
        transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
    )


def _apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None,
    thresholds: QualityThresholds,
) -> DataFrame:
    df = _compute_text_metrics(docs).withColumn(
        "own", lit(None).cast(LEARNED_REFERENCE_TYPE)
    )
    if references is None:
        references = PROSE_REFERENCES
        unmatched_docs = docs.filter(~_matches_reference_language(references))
        if not unmatched_docs.isEmpty():
            learned_df = materialize(
                _aggregate_references(
                    unmatched_docs, NUM_COMMON_WORDS, MIN_REFERENCE_WORDS
                )
            )
            df = df.drop("own").join(broadcast_if_small(learned_df), "lang", "left")
    n_words = col("n_words")
    n_chars = col("n_chars")
    learned_ref = col("own")
    shared_refs = _build_reference_array(references)

    def lookup_shares(words: Column) -> Column:
        return transform(words, lambda word: or_zero(col("shares")[word]))

    def compute_word_share(word: Column) -> Column:
        return try_divide(
            size("own_words") - size(array_remove("own_words", word)), n_words
        )

    def min_char_distance(preprocess: Callable[[Column], Column]) -> Column:
        reference_shares = array_compact(
            array_append(shared_refs["class_shares"], learned_ref["class_shares"])
        )
        return array_min(
            transform(
                reference_shares,
                lambda shares: jensen_shannon(
                    preprocess(col("class_shares")), preprocess(shares)
                ),
            )
        )

    matched_words = F.filter(
        transform("words", _normalise_word),
        lambda word: array_contains(learned_ref["words"], word),
    )
    df = _with_columns_evaluated_once(
        _with_word_shares(df, references),
        word_shares=transform(shared_refs["words"], lookup_shares),
        own_words=when(learned_ref.isNotNull(), matched_words),
        class_shares=transform("classes", lambda count: try_divide(count, n_chars)),
    )
    has_reference = (
        learned_ref.isNotNull()
        | col("lang").isNull()
        | (trim("lang") == "")
        | _matches_reference_language(references)
    )
    char_distance = when(
        has_reference, min_char_distance(lambda shares: shares)
    ).otherwise(min_char_distance(_merge_letters_and_whitespace))
    word_distances = zip_with(
        transform("word_shares", _append_remainder),
        shared_refs["word_shares"],
        jensen_shannon,
    )
    learned_distance = jensen_shannon(
        _append_remainder(transform(learned_ref["words"], compute_word_share)),
        _append_remainder(learned_ref["word_shares"]),
    )
    word_distance = least(
        array_min(word_distances), when(learned_ref.isNotNull(), learned_distance)
    )
    df = _with_columns_evaluated_once(
        df,
        char_distance=when(n_words > 0, char_distance),
        word_distance=when((n_words > 0) & has_reference, word_distance),
        # Including all inputs to ``kept`` here blocks predicate pushdown, which would tokenise the text again.
        is_out=col("base_failed"),
    )

    def threshold_ratio(
        distance_col: str,
        threshold: float,
        n_samples: Column,
        min_samples: int,
        noise: float,
    ) -> Column:
        return when(
            n_samples >= max(min_samples, 1),
            col(distance_col) ** 2 / (threshold**2 + noise / n_samples),
        )

    word_bins = max((len(reference.word_shares) for reference in references), default=0)
    char_ratio = threshold_ratio(
        "char_distance",
        thresholds.char_distance,
        n_chars,
        thresholds.min_chars,
        thresholds.char_noise * NUM_CHAR_CLASSES,
    )
    word_ratio = threshold_ratio(
        "word_distance",
        thresholds.word_distance,
        n_words,
        thresholds.min_words,
        thresholds.word_noise * word_bins,
    )
    is_outlier = (greatest(char_ratio, word_ratio) > 1) | (
        char_ratio + word_ratio > thresholds.together
    )
    return df.withColumn("kept", ~coalesce(col("is_out") | is_outlier, lit(False)))


def _matches_reference_language(references: Sequence[LanguageReference]) -> Column:
    """Check whether ``lang`` matches a reference language, either exactly or ignoring its case and region."""
    tag = col("lang").cast("string")
    languages = [reference.lang for reference in references]
    return tag.isin(languages) | lower(regexp_extract(trim(tag), "^[^-_]*", 0)).isin(
        languages
    )


def _merge_letters_and_whitespace(class_shares: Column) -> Column:
    """Merge the letter and whitespace classes, since an unknown language may be written without spaces."""
    return array_prepend(
        F.slice(class_shares, 3, NUM_CHAR_CLASSES), class_shares[0] + class_shares[1]
    )


def _with_word_shares(
    df: DataFrame, references: Sequence[LanguageReference]
) -> DataFrame:
    """Add ``shares``, a map from each reference word's hash to its relative frequency in the text.

    Matching all case and punctuation variants of those words is faster than normalising every word.
    """
    words = {word for reference in references for word in reference.word_shares}
    variants = product(
        words, (str.lower, str.capitalize, str.upper), ("", *TRAILING_PUNCTUATION)
    )
    sql_literals = sorted(
        {
            f"CAST(X'{(case_fn(word) + suffix).encode().hex()}' AS STRING)"
            for word, case_fn, suffix in variants
        }
    )
    matched_words = expr(
        f"filter(words, word -> word IN ({', '.join(sql_literals) or 'NULL'}))"
    )
    df = df.withColumn(
        "common",
        sort_array(
            transform(matched_words, lambda word: xxhash64(_normalise_word(word)))
        ),
    )

    run_ends = transform(
        "common",
        lambda word_hash, i: when(word_hash == get("common", i + 1), -1).otherwise(i),
    )
    entries = expr(
        "transform(ends, (at, i) -> struct(common[at], (at - ifnull(get(ends, i - 1), -1)) / n_words))"
    )
    return df.withColumn("ends", array_remove(run_ends, -1)).withColumn(
        "shares", map_from_entries(entries)
    )


def _build_reference_array(references: Sequence[LanguageReference]) -> Column:
    def to_struct(reference: LanguageReference) -> Column:
        hashes = array(*(xxhash64(lit(word)) for word in reference.word_shares))
        shares = list(reference.word_shares.values())
        return struct(
            lit(list(reference.class_shares)),
            hashes,
            lit([*shares, max(1 - sum(shares), 0.0)]),
        )

    schema = (
        "class_shares: array<double>, words: array<bigint>, word_shares: array<double>"
    )
    return array(*map(to_struct, references)).cast(f"array<struct<{schema}>>")


def _normalise_word(word: Column) -> Column:
    return lower(rtrim(word, lit(TRAILING_PUNCTUATION)))


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, even if a later lambda reads them for every word."""
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def _append_remainder(shares: Column) -> Column:
    return array_append(shares, greatest(1 - _total(shares, "double"), lit(0.0)))


def _count_matching_chars(text_col: str, pattern: str) -> Column:
    return length(text_col) - length(regexp_replace(text_col, pattern, ""))


def _total(values: Column, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)
