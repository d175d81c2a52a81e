"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

All numbers are little-endian. A record is framed as

    payload length (8 bytes) | checksum of the length (4) | payload | checksum of the payload (4)

and its payload is ``doc_id`` (8), a null flag for it (1), bytes per id (1: 2 or 4), and the ids.
Checksums are masked CRC-32s (rotated and offset), so they stay reliable on data with embedded checksums.

``<folder>/index`` is a Parquet table with each record's ``doc_id``, ``shard`` file, ``offset`` and
``n_tokens``. Each task attempt writes its own files and Spark commits the index, so readers
never see files from failed attempts. The folder may be on any file system that PyArrow supports.
"""

import codecs
import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache, partial
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tapewise.llm.batches import SLICE_BYTES, to_python_list, text_slices
from tapewise.llm.documents import compute_id_boundaries, sanitize_text, with_id_range
from tapewise.llm.vocabulary import (
    PACKED_ID_DTYPE,
    bytes_to_unicode,
    packed_id,
    read_tokenizer_definition,
    special_ids,
)
from tapewise.llm.word_cutter import PreTokenizer
from tapewise.operators.scanning import Batches
from tapewise.session import shuffle_partitions
from tapewise.sources.folders import Folder

LENGTH, CHECKSUM, PAYLOAD_HEAD = "<Q", "<I", "<q?B"
CRC_MASK_DELTA = 0xA282EAD8

SHARD_BYTES = 512 * 2**20
BUFFER_BYTES = 2**20
ROWS_PER_BATCH = 10_000

INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.string(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
ORDERED_SCHEMA = pa.schema(
    {"start": pa.int64(), "doc_id": pa.int64(), "packed_ids": pa.binary()}
)
SHUFFLED_SCHEMA = pa.schema(
    {"turn": pa.int64(), "doc_id": pa.int64(), "packed_ids": pa.binary()}
)

TokenSequence = tuple[int | None, np.ndarray]


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Encode every text with the ``tokenizers`` library, append ``end_id``, and write one record per row.

    Across shards sorted by name, records are ordered by ``doc_id`` (nulls first), then by text. A
    null or empty text produces only the end id, and empty input produces an empty index. Other columns
    are ignored. Fails if the folder already contains an index.
    """
    spark = docs.sparkSession
    definition = read_tokenizer_definition(tokenizer_file)
    tokenize = partial(
        _tokenize_batches,
        json.dumps(definition),
        PreTokenizer(special_ids(definition)),
        packed_id(end_id),
    )
    uri = _qualified_uri(Folder(spark, folder).create())

    def write_partition(batches: Batches) -> Batches:
        index_entries = _write_shards(
            tokenize(batches), uri, TaskContext.get().partitionId(), shard_bytes
        )
        return (
            _to_record_batch(rows, INDEX_SCHEMA)
            for rows in batched(index_entries, ROWS_PER_BATCH)
        )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    boundaries = compute_id_boundaries(texts, shuffle_partitions(spark))
    partitioned = (
        with_id_range(texts, boundaries)
        .repartitionById(max(len(boundaries), 1), "id_range")
        .drop("id_range")
    )
    index = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read and verify all records, returning ``start`` (the global token offset), ``doc_id`` and ``packed_ids``."""
    uri = _qualified_uri(Folder(spark, folder))

    def scan_shards(batches: Batches) -> Iterator[tuple]:
        fs, path = FileSystem.from_uri(uri)
        for shard, num_records, start in _rows(batches):
            with fs.open_input_stream(
                f"{path}/{shard}", buffer_size=BUFFER_BYTES
            ) as file:
                for _ in range(num_records):
                    doc_id, ids = read_record(file)
                    yield start, doc_id, ids.tobytes()
                    start += len(ids)

    shards = (
        read_index(spark, folder)
        .groupBy("shard")
        .agg(count("*").alias("records"), F.sum("n_tokens").alias("n"))
    )
    shard_offsets = shards.select(
        "shard",
        "records",
        (F.sum("n").over(Window.orderBy("shard")) - col("n")).alias("start"),
    )
    partitioned = shard_offsets.repartition(shuffle_partitions(spark))
    return partitioned.mapInArrow(
        lambda batches: _batch_by_size(scan_shards(batches), ORDERED_SCHEMA),
        from_arrow_schema(ORDERED_SCHEMA),
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read each record once, in pseudorandom ``turn`` order. Only the index is sorted; ids are fetched by offset."""
    uri = _qualified_uri(Folder(spark, folder))

    def fetch_records(batches: Batches) -> Iterator[tuple]:
        fs, path = FileSystem.from_uri(uri)
        open_shard = lru_cache(fs.open_input_file)
        for sort_key, shard, offset in _rows(batches):
            file = open_shard(f"{path}/{shard}")
            file.seek(offset)
            doc_id, ids = read_record(file)
            yield sort_key, doc_id, ids.tobytes()

    sort_key = xxhash64(lit(seed), "doc_id", "n_tokens").alias("turn")
    shuffled_index = (
        read_index(spark, folder)
        .select(sort_key, "shard", "offset")
        .orderBy("turn", "shard", "offset")
    )
    return shuffled_index.mapInArrow(
        lambda batches: _batch_by_size(fetch_records(batches), SHUFFLED_SCHEMA),
        from_arrow_schema(SHUFFLED_SCHEMA),
    )


def frame_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    bytes_per_id = 2 if ids.max(initial=0) < 2**16 else 4
    payload = (
        struct.pack(PAYLOAD_HEAD, doc_id or 0, doc_id is None, bytes_per_id)
        + ids.astype(f"<u{bytes_per_id}").tobytes()
    )
    length = struct.pack(LENGTH, len(payload))
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def read_record(file: pa.NativeFile) -> TokenSequence:
    """Read the record at the file's current position."""
    (length,) = struct.unpack(LENGTH, _read_and_verify(file, struct.calcsize(LENGTH)))
    payload = _read_and_verify(file, length)
    doc_id, is_null, bytes_per_id = struct.unpack_from(PAYLOAD_HEAD, payload)
    ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(PAYLOAD_HEAD)
    )
    return None if is_null else doc_id, ids.astype(PACKED_ID_DTYPE)


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(CHECKSUM, ((crc >> 15 | crc << 17) + CRC_MASK_DELTA) % 2**32)


def _read_and_verify(file: pa.NativeFile, length: int) -> bytes:
    framed = file.read(length + struct.calcsize(CHECKSUM))
    data = framed[:length]
    if framed[length:] != masked_checksum(data):
        raise CorruptRecordError("a record is cut short or does not match its checksum")
    return data


def _tokenize_batches(
    tokenizer_json: str, cutter: PreTokenizer, end: bytes, batches: Batches
) -> Iterator[TokenSequence]:
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    byte_alphabet = "".join(bytes_to_unicode())
    cached_packed_id = cache(packed_id)

    def encode_words(words: set[str]) -> dict[str, bytes]:
        byte_level_words = (
            codecs.charmap_decode(word.encode(), "strict", byte_alphabet)[0]
            for word in words
        )
        return dict(
            zip(
                words,
                (
                    b"".join([cached_packed_id(token.id) for token in tokenize(word)])
                    for word in byte_level_words
                ),
            )
        )

    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        encoded = to_python_list(cutter.encode(docs["text"], encode_words))
        yield from zip(
            docs["doc_id"].to_pylist(),
            (np.frombuffer(ids + end, PACKED_ID_DTYPE) for ids in encoded),
        )


def _write_shards(
    sequences: Iterator[TokenSequence], uri: str, partition_id: int, shard_bytes: int
) -> Iterator[tuple]:
    """Write the sequences, rolling over to a new shard at ``shard_bytes``, and yield their index entries."""
    fs, path = FileSystem.from_uri(uri)
    for shard_number, first_sequence in enumerate(sequences):
        shard = f"part-{partition_id:06d}-{shard_number:06d}-{uuid.uuid4().hex}.records"
        offset = 0
        with fs.open_output_stream(f"{path}/{shard}", buffer_size=BUFFER_BYTES) as file:
            for doc_id, ids in chain([first_sequence], sequences):
                yield doc_id, shard, offset, len(ids)
                offset += file.write(frame_record(doc_id, ids))
                if offset >= shard_bytes:
                    break


def _qualified_uri(folder: Folder) -> str:
    return folder.file_system.makeQualified(folder.location).toUri().toASCIIString()


def _rows(batches: Batches) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema)


def _batch_by_size(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    """Group rows into batches of roughly equal byte size. The last field of each row must be its packed ids."""
    cumulative_bytes = 0

    def assign_batch(row: tuple) -> int:
        nonlocal cumulative_bytes
        cumulative_bytes += len(row[-1]) + SLICE_BYTES // ROWS_PER_BATCH
        return cumulative_bytes // SLICE_BYTES

    return (
        _to_record_batch(batch_rows, schema)
        for _, batch_rows in groupby(rows, assign_batch)
    )
