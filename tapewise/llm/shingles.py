"""Build word shingle sets, each ordered by ascending document frequency.

Document frequencies are computed without exploding to one Spark row per shingle. Documents are hash
partitioned into blocks of bounded size. Each block pre-aggregates its shingles and emits one packed
row of counts per hash bucket. Each bucket sums the counts and returns the totals for every input row.
This avoids skew: even a shingle that occurs in every document reaches its bucket only once per block.

Shingles are identified by 64-bit hashes. Counting uses truncated hashes, whose collisions can only
overestimate a frequency. That makes pruning slightly less effective but never loses a match.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from tapewise.functions.numeric import or_zero
from tapewise.llm.batches import (
    SLICE_BYTES,
    get_bytes_and_offsets,
    split_bytes,
    lengths_to_offsets,
    to_python_list,
    rolling_hashes,
)
from tapewise.llm.documents import sanitize_text
from tapewise.session import shuffle_partitions

# Similar sets have at least this many shingles in common within their prefixes.
PREFIX_OVERLAP = 2

SKETCH_WORDS = 8
BLOCKS_PER_BUCKET = 2
BYTES_PER_ROW = 64

# Document frequencies are quantized to one byte on a log scale. Level 0 means the shingle is in only one document.
LEVELS_PER_DOUBLING = 4

COUNTS_SCHEMA = "bucket int, block int, keys binary, counts binary"
LEVELS_SCHEMA = "bucket int, block int, levels binary"
SET_SIGNATURE_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "n_shared": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "sketch": pa.list_(pa.int64()),
    }
)
SETS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("size", pa.int64()), *SET_SIGNATURE_TYPE]
)


def build_ordered_sets(
    docs: DataFrame, shingle_size: int, threshold_percent: int
) -> DataFrame:
    """Return one row per document with the ``size`` and signature of its shingle set.

    The signature columns are null unless enough shingles occur in other documents to reach a similarity
    of ``threshold_percent``. ``shared`` lists those ``n_shared`` shingles, rarest first, and ``prefix``
    holds the ones to use as join keys. Identical sets have the same ``digest``. Each shared shingle flips
    one bit of the ``sketch``.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    (total_bytes,) = texts.agg(
        or_zero(F.sum(octet_length("text") + BYTES_PER_ROW))
    ).first()
    num_partitions = shuffle_partitions(docs.sparkSession)
    num_blocks = num_partitions * max(
        1, math.ceil(total_bytes / SLICE_BYTES / num_partitions)
    )
    num_buckets = max(num_partitions, num_blocks // BLOCKS_PER_BUCKET)

    block_id = pmod(F.hash("doc_id", "text"), lit(num_blocks))
    by_block = (
        texts.withColumn("block", block_id)
        .repartitionById(num_partitions, "block")
        .groupBy("block")
    )
    counts = by_block.applyInArrow(
        lambda rows: _count_block_shingles(shingle_size, num_buckets, rows),
        COUNTS_SCHEMA,
    )
    levels = (
        counts.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket, LEVELS_SCHEMA)
    )
    cogrouped = by_block.cogroup(
        levels.repartitionById(num_partitions, "block").groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda rows, bucket_levels: _order_block_shingles(
            shingle_size, threshold_percent, rows, bucket_levels
        ),
        from_arrow_schema(SETS_SCHEMA),
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    word_hashes, word_counts = _hash_words(texts)
    # Zero padding stops shingles from spanning texts and gives a text shorter than shingle_size one shingle.
    padded = np.insert(
        word_hashes, np.repeat(np.cumsum(word_counts), shingle_size - 1), 0
    )
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    offsets = lengths_to_offsets(shingle_counts)
    offset_shifts = lengths_to_offsets(word_counts + shingle_size - 1) - offsets
    hashes = rolling_hashes(padded, shingle_size)[
        np.arange(offsets[-1]) + np.repeat(offset_shifts[:-1], shingle_counts)
    ]
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()

    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    words = word_lists.values.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(words.dictionary)), np.uint64
    )
    return hashes[words.indices.to_numpy()[is_word]], np.diff(
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    )


def _count_block_shingles(
    shingle_size: int, num_buckets: int, docs: pa.Table
) -> pa.Table:
    hashes, counts = np.unique(
        compute_shingle_sets(docs["text"].combine_chunks(), shingle_size)[0],
        return_counts=True,
    )
    hash_buckets = (hashes >> 32) * num_buckets >> 32
    bucket_ids, starts = np.unique(hash_buckets, return_index=True)
    offsets = np.append(starts, len(hashes))
    return pa.table(
        {
            "bucket": bucket_ids.astype(np.int32),
            "block": pa.repeat(docs["block"][0], len(bucket_ids)),
            "keys": split_bytes(hashes.astype(np.uint32), offsets),
            "counts": split_bytes(
                np.minimum(counts, 2**16 - 1).astype(np.uint16), offsets
            ),
        }
    )


def _aggregate_bucket(rows: pa.Table) -> pa.Table:
    keys, _ = get_bytes_and_offsets(rows["keys"].combine_chunks())
    counts, offsets = get_bytes_and_offsets(rows["counts"].combine_chunks())
    _, shingle_indices = np.unique(keys.view(np.uint32), return_inverse=True)
    levels = (
        LEVELS_PER_DOUBLING
        * np.log2(np.bincount(shingle_indices, counts.view(np.uint16)))
    ).astype(np.uint8)
    return rows.select(["bucket", "block"]).append_column(
        "levels", split_bytes(levels[shingle_indices], offsets // 2)
    )


def _order_block_shingles(
    shingle_size: int, threshold_percent: int, docs: pa.Table, bucket_levels: pa.Table
) -> pa.Table:
    hashes, offsets = compute_shingle_sets(docs["text"].combine_chunks(), shingle_size)
    unique_hash_levels, _ = get_bytes_and_offsets(
        bucket_levels.sort_by("bucket")["levels"].combine_chunks()
    )
    levels = unique_hash_levels[np.unique(hashes, return_inverse=True)[1]]

    sizes = np.diff(offsets)
    min_overlaps = np.maximum(-(-threshold_percent * sizes // 100), 1)
    max_missing_counts = np.diff(lengths_to_offsets(levels > 0)[offsets]) - min_overlaps
    signatures = [
        (
            _build_set_signature(
                hashes[start:end].view(np.int64), levels[start:end], max_missing
            )
            if max_missing >= 0
            else None
        )
        for (start, end), max_missing in zip(
            pairwise(offsets.tolist()), max_missing_counts.tolist()
        )
    ]
    return pa.table(
        [docs["doc_id"], sizes, *pa.array(signatures, SET_SIGNATURE_TYPE).flatten()],
        schema=SETS_SCHEMA,
    )


def _build_set_signature(
    hashes: np.ndarray, levels: np.ndarray, max_missing: int
) -> dict:
    """Build the signature of a set whose matches may lack at most ``max_missing`` of its shared shingles."""
    rarest_first = np.argsort(levels, kind="stable")[np.count_nonzero(levels == 0) :]
    shared = hashes[rarest_first]
    prefix_indices = rarest_first[: max_missing + PREFIX_OVERLAP]
    flip_counts = np.bincount(shared % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
    return {
        "digest": xxhash.xxh3_128_digest(hashes),
        "shared": shared,
        "n_shared": len(shared),
        "prefix": hashes[prefix_indices],
        "sketch": np.packbits(flip_counts & 1).view(np.int64),
    }
