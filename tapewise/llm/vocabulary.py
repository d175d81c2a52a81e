"""Byte-level BPE vocabularies, loaded from ``tokenizers`` JSON files or tiktoken rank files."""

import base64
import json
import math
import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

NUM_BYTE_TOKENS = 256
RANK_FILE_SUFFIX = ".tiktoken"

# Packed ids are little-endian unsigned 32-bit integers, concatenated into one binary value.
PACKED_ID_DTYPE = np.dtype("<u4")

# Bytes that a vocabulary file represents by their own Latin-1 character. The rest map to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed in merge order: the 256 bytes, then one per merge. ``ids`` maps each index to its token id."""

    spellings: list[bytes]
    merges: list[tuple[int, int]]
    ids: list[int]
    special_ids: dict[str, int]

    @classmethod
    def load(cls, tokenizer_file: str) -> "Vocabulary":
        """Load a rank file or a ``tokenizers`` JSON file. Only plain byte-level BPE is supported."""
        if Path(tokenizer_file).suffix == RANK_FILE_SUFFIX:
            entries = map(bytes.split, Path(tokenizer_file).read_bytes().splitlines())
            return cls.from_ranks(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, entries)
                }
            )
        definition = read_tokenizer_definition(tokenizer_file)
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in definition["model"]["merges"]
        ]
        tokens = [*bytes_to_unicode(), *map("".join, pairs)]
        token_to_index = {token: index for index, token in enumerate(tokens)}
        merges = [
            (token_to_index[left], token_to_index[right]) for left, right in pairs
        ]
        if len(token_to_index) < len(tokens) or any(
            max(pair) >= index for index, pair in enumerate(merges, NUM_BYTE_TOKENS)
        ):
            raise ValueError(
                f"in {tokenizer_file}, not every token comes from one merge of two older tokens"
            )

        token_bytes = [bytes([byte]) for byte in range(NUM_BYTE_TOKENS)]
        for left, right in merges:
            token_bytes.append(token_bytes[left] + token_bytes[right])
        return cls(
            token_bytes,
            merges,
            [definition["model"]["vocab"][token] for token in tokens],
            special_ids(definition),
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from token ids assigned in merge order. Assumes standard pre-tokenization."""
        token_to_index = {bytes([byte]): byte for byte in range(NUM_BYTE_TOKENS)}
        merges = []
        if not token_to_index.keys() <= ranks.keys():
            raise ValueError("not every byte is a token")
        for token in sorted(ranks.keys() - token_to_index.keys(), key=ranks.get):
            merges.append(_find_last_merge(token, token_to_index))
            token_to_index[token] = len(token_to_index)
        return cls(
            list(token_to_index), merges, [ranks[token] for token in token_to_index], {}
        )

    def spellings_by_id(self) -> pa.Array:
        """Return token bytes indexed by id. Unused ids, and one past the highest id, map to empty bytes."""
        bytes_by_id = dict(zip(self.ids, self.spellings)) | {
            id_: text.encode() for text, id_ in self.special_ids.items()
        }
        return pa.array(
            [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 2)],
            pa.binary(),
        )


def read_tokenizer_definition(tokenizer_file: str) -> dict:
    """Parse a tokenizer file and validate that it is byte-level BPE with the standard pre-tokenization regex."""
    definition = json.loads(Path(tokenizer_file).read_bytes())
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in definition["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in text for text in special_ids(definition)),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return definition


def special_ids(definition: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in definition["added_tokens"]}


def packed_id(id_: int) -> bytes:
    return id_.to_bytes(PACKED_ID_DTYPE.itemsize, "little")


def bytes_to_unicode() -> list[str]:
    """Return the character that represents each byte in a vocabulary file."""
    substitute_chars = map(chr, range(NUM_BYTE_TOKENS, 2 * NUM_BYTE_TOKENS))
    return [
        chr(byte) if byte in PRINTABLE_BYTES else next(substitute_chars)
        for byte in range(NUM_BYTE_TOKENS)
    ]


def _find_last_merge(token: bytes, token_to_index: dict[bytes, int]) -> tuple[int, int]:
    """Apply the earlier merges to the token's bytes and return the indices of the two remaining tokens."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        min_rank, position = min(
            (token_to_index.get(left + right, math.inf), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if min_rank == math.inf:
            break
        parts[position : position + 2] = [parts[position] + parts[position + 1]]
    if len(parts) != 2:
        raise ValueError(
            f"the token {token!r} does not come from one merge of two older tokens"
        )
    return token_to_index[parts[0]], token_to_index[parts[1]]
