"""Pre-tokenize texts for a byte-level tokenizer, so that each distinct word is encoded only once."""

import re
import string
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, filterfalse, pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tapewise.llm.batches import (
    get_bytes_and_offsets,
    split_bytes,
    concat_groups,
    to_python_list,
)
from tapewise.llm.vocabulary import NUM_BYTE_TOKENS, packed_id

# Every whitespace character starts with one of these bytes in UTF-8.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

# Fast path: Latin letters with an optional leading space are one word. Everything else goes through ByteLevel.
SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")

# Approximate size limit of the per-task cache of phrases and their ids, which is reused across text slices.
# An entry count would not bound memory, since in a script without spaces a phrase is a whole line.
MAX_KNOWN_BYTES = 48 * 2**20

# Python memory overhead per cache entry: a str, a bytes object and a dict slot, excluding their contents.
BYTES_PER_PHRASE = 128

WordEncoder = Callable[[set[str]], dict[str, bytes]]


class PreTokenizer:
    """Splits texts into words, starting with a vectorized split into phrases at guaranteed word boundaries.

    The boundaries are before a space and around a line feed, unless whitespace or a special token follows, and
    between an ASCII letter and a punctuation mark. Only distinct phrases are converted to Python objects.
    """

    def __init__(self, special_ids: Mapping[str, int]):
        self.specials = {text: packed_id(id_) for text, id_ in special_ids.items()}
        self.known = dict(self.specials)
        self.known_bytes = 0
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.splitter = ByteLevel(add_prefix_space=False)

        # Lookup tables indexed by adjacent byte pair: whether to split before the pair, and between its bytes.
        self.before, self.between = np.zeros(
            (2, NUM_BYTE_TOKENS, NUM_BYTE_TOKENS), bool
        )
        self.before[[*b" \n"]] = True
        self.before[
            :, [*WHITESPACE_LEAD_BYTES, *(text.encode()[0] for text in self.specials)]
        ] = False
        self.between[
            np.ix_([*string.ascii_letters.encode()], [*string.punctuation.encode()])
        ] = True
        for pair in (
            pair for text in self.specials for pair in pairwise(text.encode())
        ):
            self.between[pair] = False

    def encode(self, texts: pa.Array, encode_words: WordEncoder) -> pa.Array:
        """Return the packed ids of each text, calling ``encode_words`` once with all distinct uncached words."""
        data, text_offsets = get_bytes_and_offsets(texts)
        byte_pairs = data[:-1].astype(np.uint16) * NUM_BYTE_TOKENS + data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self.before.ravel()[byte_pairs]
        # A text's last byte is paired with the next text's first byte, so that pair must not cause a split.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= self.between.ravel()[byte_pairs] | is_boundary[:-2] & (
            data[:-1] == ord("\n")
        )
        is_boundary[text_offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        phrases = split_bytes(data, boundaries).dictionary_encode()
        encoded = self._encode_phrases(
            to_python_list(phrases.dictionary.cast(pa.string())), encode_words
        )
        return concat_groups(
            encoded.take(phrases.indices), np.searchsorted(boundaries, text_offsets)
        )

    def _encode_phrases(
        self, phrases: list[str], encode_words: WordEncoder
    ) -> pa.Array:
        if self.known_bytes > MAX_KNOWN_BYTES:
            self._forget_newer_half()
        cache = self.known
        uncached_phrases = list(filterfalse(cache.__contains__, phrases))
        words_by_phrase = {
            phrase: tuple(self._words(phrase))
            for phrase in filterfalse(SINGLE_WORD_PATTERN.fullmatch, uncached_phrases)
        }
        uncached_words = filterfalse(
            cache.__contains__, chain.from_iterable(words_by_phrase.values())
        )
        self._remember(
            encode_words(
                {
                    *filterfalse(words_by_phrase.__contains__, uncached_phrases),
                    *uncached_words,
                }
            )
        )
        self._remember(
            {
                phrase: b"".join(map(cache.get, words_by_phrase[phrase]))
                for phrase in words_by_phrase
                if phrase not in cache
            }
        )
        return pa.array(list(map(cache.get, phrases)), pa.binary())

    def _remember(self, encodings: dict[str, bytes]) -> None:
        """Add encodings to the cache. The phrases must not be cached already."""
        self.known.update(encodings)
        self.known_bytes += BYTES_PER_PHRASE * len(encodings) + sum(
            map(len, chain(encodings, encodings.values()))
        )

    def _forget_newer_half(self) -> None:
        """Evict the newest entries until the cache is half full, since frequent phrases tend to be cached first."""
        while self.known_bytes > MAX_KNOWN_BYTES // 2:
            phrase, ids = self.known.popitem()
            self.known_bytes -= BYTES_PER_PHRASE + len(phrase) + len(ids)

    def _words(self, phrase: str) -> Iterator[str]:
        for part in self.special_pattern.split(phrase):
            if part in self.specials:
                yield part
            else:
                yield from (
                    part[start:end]
                    for _, (start, end) in self.splitter.pre_tokenize_str(part)
                )
