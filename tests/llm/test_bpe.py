"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import base64
import os
import random
import string
import tracemalloc
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapewise.llm import bpe
from tapewise.llm.batches import text_slices
from tapewise.llm.vocabulary import Vocabulary, default_tokenizer_file
from tapewise.llm.word_cutter import PreTokenizer
from tests.compare import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_documents_df,
    with_conflicting_columns,
)

# Pre-tokenization regex used by byte-level tokenizers.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(default_tokenizer_file())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def assert_encodes_alike(vocabulary, library):
    codec = bpe.Codec(vocabulary)

    def assert_matches_reference(texts):
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert codec.encode(pa.array(texts, pa.string())).to_pylist() == expected

    return assert_matches_reference


def test_edge_case_texts_match_reference_and_round_trip(any_spark, vocabulary, library):
    docs = with_conflicting_columns(
        documents(any_spark, EDGE_CASE_TEXTS), "ids", "decoded"
    )
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id", "ids", "decoded"
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert_same_rows(
        result,
        [(doc_id, library.encode(text).ids, text) for doc_id, text in enumerate(texts)],
    )


def test_all_tokens_and_random_concatenations_match_reference(
    vocabulary, assert_encodes_alike
):
    tokens = [
        token_bytes.decode(errors="ignore") for token_bytes in vocabulary.spellings
    ]
    rng = random.Random(0)
    assert_encodes_alike(
        tokens + ["".join(rng.choices(tokens, k=3)) for _ in range(20_000)]
    )


def test_unicode_pre_tokenization_matches_reference(assert_encodes_alike):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x32000, 7),
    ]
    assert_encodes_alike(
        [f"a{char}1{char}! {char}'s  {char} b" for char in map(chr, code_points)]
    )


@settings(max_examples=300)
@given(st.lists(st.text(" \n 'aes1<=é", max_size=40), max_size=5))
def test_small_alphabet_texts_match_reference(assert_encodes_alike, texts):
    assert_encodes_alike(texts)


def test_trailing_whitespace_is_encoded_independently_of_next_text(
    assert_encodes_alike,
):
    assert_encodes_alike(["end\n\n", "start", "", "\n\n", "x"])


def test_trie_visits_each_shared_prefix_once():
    branches = [
        (word, depth)
        for word, _, depth in bpe.iter_trie_branches(
            {"tea", "ten", "te", "inn", "té", "tè"}
        )
    ]
    assert branches == [
        ("inn", 0),
        ("te", 0),
        ("tea", 2),
        ("ten", 2),
        ("tè", 1),
        ("té", 2),
    ]


def test_decoding_unknown_ids_and_invalid_utf8_matches_reference(
    spark, vocabulary, library
):
    partial_emoji = library.encode("\U0001f600").ids[:1]
    id_lists = [[64, 99_999, None, -1, 65], partial_emoji + [64], None, []]
    ids_df = spark.createDataFrame(list(zip(id_lists)), "ids array<int>")
    decoded = bpe.decode(ids_df, vocabulary).select("decoded")
    assert collect_rows(decoded) == [
        ("ab",),
        (library.decode(partial_emoji + [64]),),
        ("",),
        ("",),
    ]


def test_round_trip_uses_single_python_udf_and_preserves_duplicates(spark, vocabulary):
    result = bpe.round_trip(
        create_documents_df(spark, [(None, "a", None, None)] * 2), vocabulary
    )
    assert_same_rows(result.select("packed_ids", "decoded"), [(b"\x40\0\0\0", "a")] * 2)
    assert get_query_plan(result, "simple").count("in_slices(") == 1
    assert bpe.round_trip(documents(spark, []), vocabulary).isEmpty()


def test_slices_stay_near_target_size_without_splitting_texts():
    assert text_slices(pa.array(["aa", "b" * 9, "", "c", "dd"]), 4) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 5),
    ]


@pytest.mark.parametrize("operator", ["encode", "round_trip"])
def test_large_batch_encoding_has_bounded_peak_memory(spark, vocabulary, operator):
    original_method = getattr(bpe.Codec, operator)
    text = generate_prose(0, 2_000)

    def encode_with_memory_check(codec, texts):
        tracemalloc.start()
        encoded = original_method(codec, texts)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        if peak > 20 * 2**20:
            raise MemoryError(f"{peak} bytes for {texts.nbytes} bytes of text")
        return encoded

    with patch.object(bpe.Codec, operator, encode_with_memory_check):
        encoded = getattr(bpe, operator)(
            documents(spark, [text] * 1_000).repartition(1), vocabulary
        )
        decoded = bpe.decode(encoded, vocabulary) if operator == "encode" else encoded
        assert collect_rows(decoded.groupBy("decoded").count()) == [(text, 1_000)]


def test_phrase_cache_stays_bounded_with_long_phrases():
    pre_tokenizer = PreTokenizer({})
    for first in string.ascii_letters:
        texts = pa.array([first + second * 10_000 for second in string.ascii_letters])
        encoded = pre_tokenizer.encode(
            texts, lambda words: {word: word.encode("utf-32-le") for word in words}
        )
        assert encoded.to_pylist() == [
            text.encode("utf-32-le") for text in texts.to_pylist()
        ]
        assert (
            sum(len(phrase) + len(ids) for phrase, ids in pre_tokenizer.known.items())
            < 64 * 2**20
        )


@pytest.mark.parametrize("known_bytes", [0, 20_000])
def test_phrase_cache_eviction_does_not_change_ids(vocabulary, library, known_bytes):
    codec = bpe.Codec(vocabulary)
    with patch("tapewise.llm.word_cutter.MAX_KNOWN_BYTES", known_bytes):
        for seed, edge_case in enumerate(EDGE_CASE_TEXTS[1:] * 2):
            texts = [generate_prose(seed, 200), edge_case]
            assert codec.encode(pa.array(texts)).to_pylist() == [
                library.encode(text).ids for text in texts
            ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    reference = tiktoken.Encoding(
        name, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng, tokens = random.Random(0), list(ranks)
    texts = [
        b"".join(rng.choices(tokens, k=20)).decode(errors="ignore") for _ in range(500)
    ]
    texts += [*EDGE_CASE_TEXTS[1:], generate_prose(0, 300, "fr")]
    encoded = bpe.Codec(Vocabulary.load(str(path))).encode(pa.array(texts))
    assert encoded.to_pylist() == [reference.encode_ordinary(text) for text in texts]


def test_rejects_ranks_not_derivable_from_merges():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    for ranks in ({b"a": 0}, single_bytes | {b"abc": 256}):
        with pytest.raises(ValueError):
            Vocabulary.from_ranks(ranks)
