"""Test byte-level BPE against reference tokenizer libraries run on whole texts."""

import base64
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from routegraph.llm.bpe import (
    ID_TYPE,
    ByteBpe,
    decode_ids,
    encode_and_decode,
    encode_texts,
    add_token_offsets,
)
from routegraph.llm.queries import load_multilingual_vocabulary, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, random_text
from tests.support import to_sorted_tuples

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WHITE_SPACE = [
    *filter(str.isspace, map(chr, range(0x3001))),
    "\N{ZERO WIDTH SPACE}",
    "\N{MONGOLIAN VOWEL SEPARATOR}",
]
COMMON_FRAGMENTS = [*" \n'sStd.,7½éà日🚚\x00\x7f", "  ", "ll", " the", "aaaa"]
TEXT_FRAGMENTS = (
    st.sampled_from(COMMON_FRAGMENTS)
    | st.sampled_from(WHITE_SPACE)
    | st.text(max_size=2)
)
BATCHES = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=5
)


@pytest.fixture(scope="module")
def multilingual():
    return load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(
        bytes.split,
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken").read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, ID_TYPE).tolist()


@settings(deadline=None, database=None, max_examples=500)
@given(BATCHES)
def test_encoding_matches_tiktoken_and_round_trips(multilingual, by_ranks, texts):
    packed = pa.concat_arrays([*multilingual.encode(pa.array(texts))])
    assert list(map(_unpack_ids, packed.to_pylist())) == list(
        map(by_ranks.encode_ordinary, texts)
    )
    assert multilingual.decode(packed).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_for_every_vocabulary_token(multilingual, by_ranks):
    tokens = [
        token.decode(errors="ignore") for token in multilingual.tokens.to_pylist()
    ]
    texts = [*tokens, *(f"{token}q" for token in tokens)]
    actual = map(
        _unpack_ids,
        pa.concat_arrays([*multilingual.encode(pa.array(texts))]).to_pylist(),
    )
    assert list(actual) == list(map(by_ranks.encode_ordinary, texts))


def test_edge_case_rows_round_trip(spark, multilingual, by_ranks):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, random_text(random.Random(0), 250_000)),
    ]
    docs = create_docs_df(spark, rows)
    decoded = decode_ids(encode_texts(docs, multilingual), multilingual)
    actual = [
        (row.doc_id, _unpack_ids(row.ids), row.n_tokens, row.decoded_text, row.key)
        for row in decoded.collect()
    ]
    ids = {text: by_ranks.encode_ordinary(text or "") for _, text in rows}
    expected = [
        (doc_id, ids[text], len(ids[text]), text or "", "theirs")
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        encode_and_decode(docs, multilingual).to(decoded.schema)
    ) == to_sorted_tuples(decoded)
    assert decode_ids(encode_texts(docs.limit(0), multilingual), multilingual).isEmpty()


def test_offsets_match_huggingface_tokenizer(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    vocabulary = ByteBpe.from_json(path)
    hf_tokenizer = Tokenizer.from_file(str(path))
    hf_tokenizer.encode_special_tokens = True
    encoded = encode_texts(
        create_docs_df(spark, list(enumerate(EDGE_CASE_TEXTS))), vocabulary
    )
    for row in add_token_offsets(encoded, vocabulary).collect():
        expected = hf_tokenizer.encode(row.text or "", add_special_tokens=False)
        assert [token.id for token in row.tokens] == expected.ids
        assert [(token.start, token.end) for token in row.tokens] == expected.offsets
    assert vocabulary.tokens[50256].as_py() == b"<|endoftext|>"


def test_decoding_ids_truncated_mid_character_preserves_bytes(spark, multilingual):
    encoded = encode_texts(create_docs_df(spark, [(1, "ok\U0001d11e")]), multilingual)
    truncated = encoded.withColumn("ids", expr("substring(ids, 1, 4 * (n_tokens - 1))"))
    row = decode_ids(truncated, multilingual).first()
    assert row.decoded_text == "ok\N{REPLACEMENT CHARACTER}"
    assert len(row.decoded_bytes) > 2 and row.text.encode().startswith(
        row.decoded_bytes
    )
    assert (
        decode_ids(truncated.withColumn("ids", lit(None).cast("binary")), multilingual)
        .first()
        .decoded_text
        == ""
    )


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_json(get_tokenizer_path("word_bpe_49k.json"))


def test_full_piece_cache_does_not_change_ids(monkeypatch, multilingual, by_ranks):
    monkeypatch.setattr("routegraph.llm.bpe.BATCH_BYTES", 500)
    monkeypatch.setattr("routegraph.llm.bpe.REMEMBERED_BYTES", 100)
    rng = random.Random(1)
    tokenizer = ByteBpe(multilingual.definition)
    texts = ["", *(random_text(rng, 50) for _ in range(20)), ""]
    packed = pa.concat_arrays([*tokenizer.encode(pa.array(texts))])
    assert list(map(_unpack_ids, packed.to_pylist())) == list(
        map(by_ranks.encode_ordinary, texts)
    )
    assert len(tokenizer._memory[0]) < 100
