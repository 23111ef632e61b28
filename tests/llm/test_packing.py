import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from airledger.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from airledger.llm.queries import default_tokenizer_path, packed_pieces
from airledger.llm.tokenizing import tokenize
from tests.compare import assert_same_rows, collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    generate_text,
    read_rows,
)


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4").tobytes() for encoding in encodings]


def get_packed_lengths(chunks, capacity):
    packed_lengths = defaultdict(int)
    for sequence_id, offset, length in values(
        chunks, "sequence_id", "offset", "length"
    ):
        assert offset == packed_lengths[sequence_id] and 0 < length <= capacity - offset
        packed_lengths[sequence_id] += length
    return packed_lengths


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=40), st.sampled_from([16, 21]))
def test_best_fit_decreasing_selects_fullest_sequence_that_fits(lengths, capacity):
    sequence_ids, offsets = best_fit_decreasing(np.array(lengths, dtype=int), capacity)
    packed_lengths = {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        candidate_offsets = [
            used for used in packed_lengths.values() if used + lengths[i] <= capacity
        ]
        assert (
            offsets[i]
            == max(candidate_offsets, default=0)
            == packed_lengths.get(sequence_ids[i], 0)
        )
        packed_lengths[sequence_ids[i]] = offsets[i] + lengths[i]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(str(Path(default_tokenizer_path()).with_name(name)))
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "It 's it's e ́é ΟΔΟΣ Σ x<|endoftext|>y \x1c\x85 12.5",
    ]
    ids, lengths = tokenize(pa.array(texts), tokenizer)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("aesxTÉßİǅªΣ́'1.,!? \n\xa0") | st.text(), min_size=1, max_size=20)
)
def test_plain_word_fast_path_preserves_token_ids(word_tokenizer, texts):
    ids, lengths = tokenize(pa.array(texts), word_tokenizer)
    expected = [
        word_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_packs_sample_corpus_losslessly_with_high_utilization(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    encoded_docs = dict(
        zip((row["doc_id"] for row in docs), encode_texts(row["text"] for row in docs))
    )
    chunks = collect_records(packed_pieces(spark, sample_dir))
    packed_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        encoded = encoded_docs[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            packed_counts[chunk["doc_id"]],
            len(encoded) // 4,
        )
        assert chunk["ids_crc32"] == zlib.crc32(
            encoded[4 * chunk["start"] :][: 4 * chunk["length"]]
        )
        packed_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_counts == {
        doc_id: len(encoded) // 4 for doc_id, encoded in encoded_docs.items()
    }
    assert np.mean(list(get_packed_lengths(chunks, 2048).values())) > 0.99 * 2048


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text("long", 30_000)]
    texts += [generate_text(seed, seed) for seed in range(40)]
    docs = make_documents_df(spark, texts).withColumns(
        {"start": lit("x"), "shard": lit(None)}
    )
    options = {"end_id": 1, "capacity": 64, "shard_bytes": 50_000}
    packed_df = pack_documents(docs, default_tokenizer_path(), **options)
    chunks = collect_records(packed_df)
    sequences = index_by_id(
        assemble_sequences(packed_df, capacity=64, pad_id=7), "sequence_id"
    )

    reconstructed = [b""] * len(texts)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        ids = sequences[chunk["sequence_id"]]["ids"]
        reconstructed[chunk["doc_id"]] += ids[4 * chunk["offset"] :][
            : 4 * chunk["length"]
        ]
    assert reconstructed == encode_texts(texts)
    for sequence_id, used in get_packed_lengths(chunks, 64).items():
        n_pad_tokens = 0 if used.bit_count() == 1 else 64 - used
        assert sequences[sequence_id]["ids"][4 * used :] == b"\7\0\0\0" * n_pad_tokens
    assert_same_rows(
        pack_documents(docs.repartition(5), default_tokenizer_path(), **options), chunks
    )


def test_packs_all_rows_with_null_or_duplicate_ids(spark):
    docs = make_documents_df(spark, [(None, None), (3, "a"), (3, "a")])
    packed_df = pack_documents(docs, default_tokenizer_path(), end_id=1)
    assert values(packed_df, "offset", "doc_id", "length") == [
        (0, 3, 2),
        (2, 3, 2),
        (4, None, 1),
    ]
