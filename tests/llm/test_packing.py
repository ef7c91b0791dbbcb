import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.packing import TOKENIZER, bucket_by_length, tokenize_and_split
from tallyhouse.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_rows,
    write_corpus,
)
from tests.support import assert_rows, collect_rows

FRAGMENTS = [
    *"aAsSlLtéÉΣİ中1 \n\t\x0b\x1c\xa0\u0301\u0338.,!'<=|~",
    "<|endoftext|>",
    "'ll",
    "ing",
]
FRAGMENTS += ["<|ENDOFTEXT|>", "ß", "ÿ", "×", " Word"]


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    definition = read_tokenizer(request.param)
    encoder = Encoder(definition)
    assert encoder.by_word == (request.param == TOKENIZER)
    return encoder, Tokenizer.from_str(definition)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts]).slice(1))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("remembered_bytes", [0, 60, 10**6])
def test_word_cache_eviction_does_not_change_token_ids(remembered_bytes):
    definition = read_tokenizer(TOKENIZER)
    encoder = Encoder(definition, remembered_bytes)
    tokenizer = Tokenizer.from_str(definition)
    assert encoder.by_word
    for text in [
        "One, two three.",
        "three four ONE",
        "",
        "x" * 500,
        "four two",
        "four two",
    ]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected


def test_each_token_belongs_to_exactly_one_unpadded_sequence(
    spark, tmp_path, small_dir
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 2047,
        "a " * 2048,
        *(row[1] for row in read_rows(small_dir)),
    ]
    data_dir = write_corpus(spark, tmp_path, documents=enumerate(texts))
    sequences = (
        queries.sequence_packing(spark, data_dir).toArrow().sort_by("sequence_id")
    )
    assert sequences["sequence_id"].to_pylist() == list(range(len(sequences)))
    assert set(sequences["offset"].to_pylist()) == {0}
    assert (np.diff(sequences["length"]) <= 0).all()

    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        start = 0
        while start < len(ids):
            length = min(2048, 2 ** ((len(ids) - start).bit_length() - 1))
            expected.append(
                (doc_id, start, length, zlib.crc32(ids[start:][:length]), len(ids))
            )
            start += length
    assert_rows(sequences.drop_columns(["sequence_id", "offset"]), expected)


def test_sequences_include_token_ids_and_are_independent_of_partitioning(spark):
    rows = [(1, "a " * 10), (1, "a " * 10), (1, "a"), (2, None), (None, "a")]
    chunks = tokenize_and_split(
        create_documents_df(spark, rows), max_length=4, end_id=7
    )
    packed = sorted(collect_rows(bucket_by_length(chunks)))
    assert [row[:3] for row in packed] == [
        (1, 0, 4),
        (1, 4, 4),
        (1, 8, 2),
        (1, 10, 1),
        (2, 0, 1),
    ]
    assert packed[-1][4] == b"\x07\x00\x00\x00"
    assert_rows(bucket_by_length(chunks.repartition(3)), packed)
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_split(create_documents_df(spark, rows), max_length=6)
