"""Tests for token record round trips, ordered and shuffled reads, and corruption detection."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tapewise.llm import records
from tapewise.llm.vocabulary import default_tokenizer_file
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_documents_df,
    with_conflicting_columns,
)

TEXTS = [
    *((7 * index - 30, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
    *((2**62 - index, generate_prose(index, 40)) for index in range(60)),
    *[(None, "no id"), (5, "twice"), (5, "twice"), (5, "same id"), (0, "zero")],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('records')}/with space"
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(*row, None, None) for row in TEXTS]),
        "id_range",
        "shard",
        "start",
    )
    records.write_records(docs_df, path, default_tokenizer_file(), shard_bytes=1000)
    return path


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    sorted_rows = sorted(
        TEXTS, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    token_arrays = [
        np.array([*tokenizer.encode(text or "").ids, 0], "<u4")
        for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (offset, doc_id, token_ids.tobytes())
        for offset, (doc_id, _), token_ids in zip(offsets, sorted_rows, token_arrays)
    ]


def test_records_round_trip_in_id_order_across_shards(spark, folder, expected):
    assert_same_rows(records.read_records(spark, folder), expected)
    assert records.read_index(spark, folder).select("shard").distinct().count() > 12


def test_shuffled_read_returns_each_record_once_in_seeded_order(
    spark, folder, expected
):
    first_read, same_seed_read, other_seed_read = (
        collect_rows(records.read_shuffled(spark, folder, seed).drop("turn"))
        for seed in (1, 1, 2)
    )
    assert first_read == same_seed_read != other_seed_read
    assert_same_rows(first_read, [row[1:] for row in expected])


def test_ignores_orphaned_files_from_failed_task_attempts(spark, folder, expected):
    with open(f"{folder}/part-000000-000000-lost.records", "wb") as file:
        file.write(records.frame_record(1, np.array([1, 2]))[:-3])
    assert records.read_records(spark, folder).count() == len(expected)


def test_write_fails_if_output_already_exists(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        records.write_records(documents(spark, ["a"]), folder, default_tokenizer_file())


def test_empty_table_produces_no_records(spark, tmp_path):
    records.write_records(documents(spark, []), str(tmp_path), default_tokenizer_file())
    assert records.read_records(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(("ids", "size"), [([0, 65_535], 30), ([0, 65_536], 34)])
def test_detects_every_bit_flip_and_truncation(ids, size):
    frame = records.frame_record(-3, np.array(ids))
    doc_id, decoded_ids = records.read_record(pa.BufferReader(frame))
    assert (len(frame), doc_id, decoded_ids.tolist()) == (size, -3, ids)
    # Simulate corruption by flipping each bit and truncating at each byte offset.
    flipped_frames = (
        (int.from_bytes(frame) ^ 1 << bit).to_bytes(size) for bit in range(8 * size)
    )
    for corrupt_frame in (*flipped_frames, *(frame[:end] for end in range(size))):
        with pytest.raises(records.CorruptRecordError):
            records.read_record(pa.BufferReader(corrupt_frame))
