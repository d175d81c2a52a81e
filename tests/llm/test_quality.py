"""Tests for quality counts against a brute-force reference and for filtering of high- and low-quality text."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tapewise.llm.quality import (
    COUNT_COLUMNS,
    MAX_LANGUAGES,
    assess_quality,
    jensen_shannon,
    filter_by_quality,
    learn_references,
)
from tests.compare import assert_same_rows, get_query_plan, collect_rows
from tests.llm.brute_force import compute_quality_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_documents_df,
    with_conflicting_columns,
)

HIGH_QUALITY_TEXT = """The harbour was quiet when the first boats came in. A thin fog lay on the water, and the gulls that
usually followed the catch had stayed on the roofs. It is said in the village that such mornings bring luck, but
nobody who works on the quay would admit to believing it. By eight the crates were stacked, weighed and sold."""

# Synthetic low-quality samples, mostly generated by corrupting prose.
LOW_QUALITY_TEXTS = [
    generate_prose(1, 200).replace(" ", "### "),
    generate_prose(2, 200).upper(),
    " ".join(word for word in generate_prose(3, 600).split() if len(word) > 5),
    " | ".join(word for word in generate_prose(4, 120).split() if len(word) > 5),
    " ".join(str(number**3) for number in range(200)),
]


def test_counts_match_brute_force(any_spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS,
        "a b c d e " * 2,
        "a " * 5,
        "a " * 6,
        "x\n \nx\nx\r\n \nx",
        "a bc d e f ab c d e f",
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "<\n", "\n"], k=length))
        for length in range(120)
    ]
    result_df = assess_quality(documents(any_spark, texts)).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert_same_rows(
        result_df,
        [(doc_id, *compute_quality_counts(text)) for doc_id, text in enumerate(texts)],
    )


@pytest.mark.parametrize("lang", ["en", None, "en-US", "EN_gb"])
def test_keeps_prose_of_any_length_and_drops_low_quality_text(spark, lang):
    lengths = (10, 30, 60, 120, 500, 4000)
    high_quality_texts = [
        HIGH_QUALITY_TEXT,
        *(
            generate_prose(seed, n, text_lang)
            for seed in range(5)
            for n in lengths
            for text_lang in ("de", "en", "es", "fr")
        ),
    ]
    filtered_df = filter_by_quality(
        documents(
            spark, [*high_quality_texts, *LOW_QUALITY_TEXTS, None, "too short"], lang
        )
    )
    assert_same_rows(filtered_df.select("text"), zip(high_quality_texts))


def test_assesses_language_once_reference_is_available(spark):
    docs_df = documents(
        spark,
        [*(generate_prose(seed, 300) for seed in range(20)), *LOW_QUALITY_TEXTS[:2]],
        lang="xx",
    )
    assessed_df = assess_quality(docs_df).select(
        "doc_id", "kept", col("word_distance").isNotNull()
    )
    assert_same_rows(assessed_df, [(doc_id, doc_id < 20, True) for doc_id in range(22)])
    (reference,) = learn_references(
        docs_df.union(documents(spark, [HIGH_QUALITY_TEXT], "rare")), common_words=3
    )
    assert (reference.lang, sum(reference.class_shares)) == ("xx", pytest.approx(1))
    assert reference.word_shares["the"] == pytest.approx(0.06, abs=0.01)
    assert filter_by_quality(docs_df, [reference]).count() == 20
    assert filter_by_quality(docs_df, []).count() == 22


@pytest.mark.parametrize("lang", ["it", ""])
def test_filters_language_without_builtin_reference(any_spark, lang):
    # Simulate an unknown language by swapping vowels.
    vowel_map = str.maketrans("aeiouAEIOU", "uoaeiUOAEI")
    high_quality_texts = [
        generate_prose(seed, 300).translate(vowel_map) for seed in range(20)
    ]
    docs_df = documents(
        any_spark,
        [
            *high_quality_texts,
            *(text.translate(vowel_map) for text in LOW_QUALITY_TEXTS),
            None,
        ],
        lang,
    )
    assert_same_rows(
        filter_by_quality(with_conflicting_columns(docs_df, "own")).select("text"),
        zip(high_quality_texts),
    )


def test_applies_character_checks_to_rare_language_without_reference(spark):
    unspaced_text = "\n".join(
        f"第{number}天早上，渔船回到了安静的港口，水面上飘着一层薄雾。"
        for number in "一二三四五六七八九十"
    )
    docs_df = documents(
        spark,
        [
            HIGH_QUALITY_TEXT,
            unspaced_text,
            LOW_QUALITY_TEXTS[0],
            LOW_QUALITY_TEXTS[4],
            *[LOW_QUALITY_TEXTS[1]] * 10,
        ],
        "rare",
    )
    assert_same_rows(filter_by_quality(docs_df).select("doc_id"), [(0,), (1,)])


def test_learned_reference_does_not_affect_other_languages(spark):
    docs_df = create_documents_df(
        spark,
        [(0, LOW_QUALITY_TEXTS[2], lang, "web") for lang in ["en", None, *["xx"] * 10]],
    )
    assert filter_by_quality(docs_df).filter("lang IS DISTINCT FROM 'xx'").isEmpty()


def test_assesses_more_than_max_languages(spark):
    text_col = lit(generate_prose(0, 1000)).alias("text")
    docs_df = spark.range(MAX_LANGUAGES + 1).select(
        col("id").alias("doc_id"), text_col, col("id").alias("lang")
    )
    assert (
        assess_quality(docs_df).filter("kept AND word_distance < 0.001").count()
        == MAX_LANGUAGES + 1
    )


def test_preserves_duplicate_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, HIGH_QUALITY_TEXT, None, None)] * 2),
        "row",
        "words",
        "kept",
        "n_words",
    )
    assert filter_by_quality(docs_df).columns == docs_df.columns
    assert_same_rows(filter_by_quality(docs_df), docs_df)
    assert assess_quality(docs_df.limit(0)).isEmpty()
    assert learn_references(docs_df.limit(0)) == []


def test_jensen_shannon_distance_ranges_from_0_to_1(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *(jensen_shannon(lit(p), lit(q)) for p, q in pairs)
    )
    assert collect_rows(distances_df.toDF("a", "b", "c")) == [
        pytest.approx((0, 1, 0.5579), abs=1e-4)
    ]


def test_filter_tokenizes_once_without_shuffle_or_python_udfs(spark, sample_dir):
    plan = get_query_plan(
        filter_by_quality(spark.read.parquet(f"{sample_dir}/documents.parquet")),
        "simple",
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1
