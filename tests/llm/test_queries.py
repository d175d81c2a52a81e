"""Tests for the built-in reports and the corpus pipeline, on sample documents and on an empty table."""

import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from statistics import fmean

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tapewise.llm import queries
from tapewise.llm.vocabulary import default_tokenizer_file
from tapewise.sources.tables import write_parquet
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_documents_df,
    with_conflicting_columns,
    words,
)
from tests.tables import read_records


@pytest.fixture(scope="module")
def docs(sample_dir):
    return sorted(read_records(sample_dir, "documents"), key=lambda doc: doc.doc_id)


@pytest.fixture(scope="module")
def packed_ids(docs):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return [np.array(tokenizer.encode(doc.text).ids, "<u4").tobytes() for doc in docs]


def sha256_hex(data: bytes) -> str:
    return sha256(data).hexdigest()


def test_bpe_round_trip(spark, sample_dir, docs, packed_ids):
    encoded = zip(docs, packed_ids)
    expected = [
        (doc.doc_id, len(ids) // 4, sha256_hex(ids), sha256_hex(doc.text.encode()))
        for doc, ids in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_token_records(spark, sample_dir, docs, packed_ids):
    lengths = [len(ids) // 4 + 1 for ids in packed_ids]
    checksums = [zlib.crc32(ids + bytes(4)) for ids in packed_ids]
    expected = zip(
        (doc.doc_id for doc in docs), accumulate(lengths, initial=0), lengths, checksums
    )
    assert_same_rows(queries.token_records(spark, sample_dir), expected)


def test_near_duplicate_groups(spark, sample_dir, docs):
    shingle_sets = [
        (doc.doc_id, frozenset(map(hash, brute_force.shingles(doc.text, 3))))
        for doc in docs
    ]
    component_ids = brute_force.components(
        brute_force.find_similar_pairs(shingle_sets, 90)
    )
    expected = [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("report", "base", "kinds"),
    [
        (
            queries.personal_data_spans,
            brute_force.base_personal_data,
            ["email", "ip", "card", "phone"],
        ),
        (queries.secret_spans, brute_force.base_secrets, ["assign", "access", "hex"]),
    ],
)
def test_span_reports(spark, sample_dir, docs, report, base, kinds):
    rows = sorted(collect_rows(report(spark, sample_dir)))
    for doc, (doc_id, *counts, base_digest, spans) in zip(docs, rows, strict=True):
        expected = base(doc.text)
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert (doc_id, counts) == (
            doc.doc_id,
            [sum(span[0] == kind for span in expected) for kind in kinds],
        )
        assert base_digest == sha256_hex(",".join(serialized_spans).encode())
        assert set(serialized_spans) <= set(spans.split(","))
        assert not spans or any(map(str.isdigit, doc.text))


def test_source_mix(spark, sample_dir, docs):
    mix_df = queries.source_mix(spark, sample_dir)
    assert_same_rows(
        mix_df.select("doc_id", "size"),
        [(doc.doc_id, len(words(doc.text))) for doc in docs],
    )
    source_totals = mix_df.groupBy("source", "target").sum("taken").collect()
    assert all(
        abs(target - sampled_count) <= 0.5 for _, target, sampled_count in source_totals
    )


def test_quality_verdicts_match_labels(spark, sample_dir, docs):
    verdicts_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    assert all(
        verdicts_by_id[doc.doc_id][1:7] == brute_force.compute_quality_counts(doc.text)
        for doc in docs
    )
    labeled_rows = [
        (label.quality, verdicts_by_id[label.doc_id])
        for label in read_records(sample_dir, "labels")
    ]
    assert (
        fmean(
            row.kept
            for is_high_quality, row in labeled_rows
            if is_high_quality and not row.base_failed
        )
        > 0.995
    )
    assert (
        fmean(row.kept for is_high_quality, row in labeled_rows if not is_high_quality)
        < 0.1
    )


def test_language_predictions_on_held_out_documents(spark, sample_dir, docs):
    predictions = sorted(queries.language_predictions(spark, sample_dir).collect())
    assert [row.held_out for row in predictions] == [
        zlib.crc32(str(doc.doc_id).encode()) % 4 == 2 for doc in docs
    ]
    assert (
        fmean(
            row.lang_pred == doc.lang
            for row, doc in zip(predictions, docs)
            if row.held_out
        )
        > 0.98
    )


def test_pipeline_applies_every_stage_to_edge_case_rows(spark, tmp_path):
    # The token is a dummy secret.
    texts = [
        generate_prose(0, 200),
        generate_prose(1, 200),
        f"{generate_prose(2, 200)} token={'5e' * 20}",
        generate_prose(3, 200),
    ]
    texts += [
        texts[0],
        f"{texts[1]} The end.",
        generate_prose(4, 200).upper(),
        *EDGE_CASE_TEXTS[:8],
        EDGE_CASE_TEXTS[-1],
    ]
    rows = [
        (doc_id, text, None, None if doc_id in (0, 3) else "web")
        for doc_id, text in enumerate(texts)
    ]
    rows = with_conflicting_columns(
        create_documents_df(spark, [*rows, rows[3]]),
        "row",
        "kept",
        "size",
        "count",
        "packed_ids",
    )
    outputs = [rows]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(
            write_parquet(stage(spark, outputs[-1], ""), f"{tmp_path}/{name}")
        )
    assert all(output_df.dtypes == rows.dtypes for output_df in outputs[:-1])

    _, filtered, deduplicated, redacted, mixed, encoded = (
        Counter(row.doc_id for row in df.collect()) for df in outputs
    )
    assert filtered == Counter([0, 1, 2, 3, 3, 4, 5])
    assert deduplicated == redacted == Counter(range(4))
    assert (
        outputs[3]
        .filter("contains(text, '[ASSIGN]') AND NOT contains(text, '5e5e')")
        .count()
        == 1
    )
    assert mixed == encoded
    assert min(mixed[1], mixed[2]) >= 1 >= max(mixed[0], mixed[3])


def test_pipeline_handles_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
