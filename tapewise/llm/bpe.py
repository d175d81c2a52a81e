"""Byte-level BPE encoding and decoding. The encoder traverses a trie of distinct words.

Dropping the last token from a word's encoding leaves the encoding of the remaining prefix. One state
per prefix, its last token, is therefore enough to encode all words, and words with a common prefix
share its states. Each task builds a trie from its own texts, so no shuffle is needed.

Token ids match the ``tokenizers`` library, which also parses special token strings in a text as
special tokens. Each row is processed independently, regardless of other columns or duplicate rows.
Null text produces no ids. Output columns overwrite input columns of the same name.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tapewise.llm.batches import (
    apply_to_texts,
    get_bytes_and_offsets,
    concat_groups,
    lengths_to_offsets,
    to_python_list,
)
from tapewise.llm.documents import sanitize_text
from tapewise.llm.vocabulary import (
    NUM_BYTE_TOKENS,
    PACKED_ID_DTYPE,
    Vocabulary,
    packed_id,
)
from tapewise.llm.word_cutter import PreTokenizer

# The phrases, trie states and ids of a slice take about twenty times the memory of its texts.
SLICE_BYTES = 2**20


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` and add the token ids as the integer array column ``ids``."""
    return docs.withColumn(
        "ids",
        apply_to_texts(
            Codec(vocabulary).encode, sanitize_text(), "array<int>", SLICE_BYTES
        ),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
    token_bytes = vocabulary.spellings_by_id()

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _decode_id_lists(ids, token_bytes)

    return df.withColumn("decoded", decode_ids(col("ids").cast("array<bigint>")))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, adding ``packed_ids`` (32-bit little-endian) and ``decoded``."""
    result = apply_to_texts(
        Codec(vocabulary).round_trip,
        sanitize_text(),
        "packed_ids binary, decoded string",
        SLICE_BYTES,
    )
    return docs.withColumns(
        {"packed_ids": result["packed_ids"], "decoded": result["decoded"]}
    )


def iter_trie_branches(words: Iterable[str]) -> Iterator[tuple[str, bytes, int]]:
    """Traverse the byte trie of distinct words depth-first, yielding each word, its byte path and its branch depth.

    Words are visited in sorted order, so the branch depth is the length of the common prefix with the previous word.
    """
    previous_path = b""
    for word in sorted(words):
        path = word.encode()
        min_length = min(len(path), len(previous_path))
        diff_bits = int.from_bytes(path[:min_length]) ^ int.from_bytes(
            previous_path[:min_length]
        )
        yield word, path, min_length - (diff_bits.bit_length() + 7) // 8
        previous_path = path


class Codec:
    """Encodes and decodes Arrow arrays inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        self.merges = vocabulary.merges
        self.merged = {
            pair: token for token, pair in enumerate(vocabulary.merges, NUM_BYTE_TOKENS)
        }
        self.tokens = {
            token_bytes: token for token, token_bytes in enumerate(vocabulary.spellings)
        }
        self.lengths = [len(token_bytes) for token_bytes in vocabulary.spellings]
        self.packed = [packed_id(id_) for id_ in vocabulary.ids]
        self.spellings = vocabulary.spellings_by_id()
        self.cutter = PreTokenizer(vocabulary.special_ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        return _unpack_ids(self.cutter.encode(texts, self.encode_words))

    def round_trip(self, texts: pa.Array) -> pa.Array:
        packed = self.cutter.encode(texts, self.encode_words)
        decoded = _decode_id_lists(_unpack_ids(packed), self.spellings)
        return pa.StructArray.from_arrays([packed, decoded], ["packed_ids", "decoded"])

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Map each distinct word to its packed token ids.

        ``last_tokens[depth]`` is the state of the trie node at that depth on the current path: the only
        token ending there that is compatible with the state of the node where it starts.
        """
        find_token = self.tokens.get
        lengths = self.lengths
        packed = self.packed
        encodings = {}
        last_tokens = [None]
        pair_cache = {}
        for word, path, branch_depth in iter_trie_branches(words):
            del last_tokens[branch_depth + 1 :]
            for depth in range(branch_depth + 1, len(path) + 1):
                start, is_compatible = depth, False
                while not is_compatible:
                    start -= 1
                    if (token := find_token(path[start:depth])) is not None:
                        pair = last_tokens[start], token
                        if (is_compatible := pair_cache.get(pair)) is None:
                            is_compatible = pair_cache[pair] = (
                                start == 0 or self._stay_apart(*pair)
                            )
                last_tokens.append(token)

            reversed_ids, depth = [], len(path)
            while depth:
                reversed_ids.append(packed[last_tokens[depth]])
                depth -= lengths[last_tokens[depth]]
            encodings[word] = b"".join(reversed_ids[::-1])
        return encodings

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode back to the same pair.

        Undoes their merges in reverse order to check whether a merge across the token boundary would apply first.
        """
        rank_limit = math.inf
        while self.merged.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit = left
                left = self.merges[left - NUM_BYTE_TOKENS][1]
            else:
                # Equal-rank merges apply left to right, so the one across the boundary wins the tie.
                rank_limit = right + 1
                right = self.merges[right - NUM_BYTE_TOKENS][0]
        return False


def _unpack_ids(packed: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(packed)
    return pa.ListArray.from_arrays(
        offsets // PACKED_ID_DTYPE.itemsize, data.view("<i4")
    )


def _decode_id_lists(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    joined = concat_groups(
        tokens, lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    )
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in to_python_list(joined)],
            pa.string(),
        )
