"""Batch tokenization that minimises redundant tokenizer work.

If a tokenizer splits on whitespace and discards it, each distinct word is encoded only once. Most of
the remaining cost is normalisation and pre-tokenization, which words of plain letters skip by going
straight to the tokenizer's model. If this fast path gives different ids on a set of probe texts, the
full texts are encoded instead.
"""

from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airledger.llm.arrays import blocks, lengths_to_offsets, ranges
from airledger.llm.texts import split_words, iter_text_blocks

ID_TYPE = np.dtype("<u4")

# The flattened token ids of a batch of texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]

_IDS_PER_BATCH = 2**19
_BLOCK_BYTES = 2**18
# No Unicode normalisation form combines one of these letters with its neighbour.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_TRAILING_PUNCTUATION = ".,;:!?"
_SPACING_PROBE = " One  word,\tand\r\nit's 12 \v\fmore.\n"


def tokenize(texts: pa.Array, tokenizer: Tokenizer) -> Encoded:
    """Return the token ids of each full text, without adding special tokens."""
    letter_map = _build_letter_map(tokenizer)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    punctuation_probes = [
        f"Word{mark} word{mark}{mark}" for mark in _TRAILING_PUNCTUATION
    ]
    probe = pa.array(
        [_SPACING_PROBE, "".join(letter_map), *punctuation_probes, *added_tokens]
    )
    if all(
        map(
            np.array_equal,
            _encode_by_word(probe, tokenizer, letter_map),
            _encode_full_texts(probe, tokenizer),
        )
    ):
        return _encode_by_word(texts, tokenizer, letter_map)
    return _encode_full_texts(texts, tokenizer)


def _build_letter_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each letter that does not split a word to the form the tokenizer's model receives."""
    letter_map = {}
    for letter in _LATIN_LETTERS if tokenizer.pre_tokenizer else ():
        word = f"x{letter}x"
        normalized = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        (piece, _), *extra_pieces = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        if not extra_pieces and piece[0] == piece[-1] == "x":
            letter_map[letter] = piece[1:-1]
    return letter_map


def _encode_by_word(
    texts: pa.Array, tokenizer: Tokenizer, letter_map: dict[str, str]
) -> Encoded:
    """Encode each distinct word once, as a stem of plain letters plus trailing punctuation.

    Words that do not match this pattern get an empty stem and go through the full tokenizer.
    """
    words = split_words(texts)
    pattern = (
        f"^(?P<stem>[x{''.join(letter_map)}]+)(?P<rest>[{_TRAILING_PUNCTUATION}]*)$"
    )
    stems, remainders = pc.extract_regex(words.vocabulary, pattern).flatten()
    stems = stems.fill_null("").dictionary_encode()
    remainders = pc.coalesce(remainders, words.vocabulary).dictionary_encode()

    tokenize_stem = tokenizer.model.tokenize
    translation_table = str.maketrans(letter_map)
    encoded_stems = _concat_batches(
        [
            [token.id for token in tokenize_stem(stem.translate(translation_table))]
            for stem in block.to_pylist()
        ]
        for block in iter_text_blocks(stems.dictionary, _BLOCK_BYTES)
    )
    encoded_parts = tuple(
        map(
            np.concatenate,
            zip(encoded_stems, _encode_full_texts(remainders.dictionary, tokenizer)),
        )
    )
    part_indices = np.column_stack(
        [stems.indices, len(stems.dictionary) + remainders.indices.to_numpy()]
    )
    encoded_words = _assemble_token_ids(
        encoded_parts, part_indices.ravel(), np.full(len(part_indices), 2)
    )
    return _assemble_token_ids(encoded_words, words.ids, words.lengths)


def _encode_full_texts(texts: pa.Array, tokenizer: Tokenizer) -> Encoded:
    def encode(block: pa.Array) -> list[list[int]]:
        encodings = tokenizer.encode_batch_fast(
            block.to_pylist(), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    return _concat_batches(map(encode, iter_text_blocks(texts, _BLOCK_BYTES)))


def _concat_batches(batches: Iterable[list[list[int]]]) -> Encoded:
    ids, lengths = [np.zeros(0, ID_TYPE)], []
    for batch in batches:
        ids.append(np.fromiter(chain.from_iterable(batch), ID_TYPE))
        lengths.extend(map(len, batch))
    return np.concatenate(ids), np.array(lengths, dtype=np.int64)


def _assemble_token_ids(
    encoded_parts: Encoded, part_indices: np.ndarray, n_parts: np.ndarray
) -> Encoded:
    """Build each text's token ids by concatenating its ``n_parts`` entries from ``encoded_parts``."""
    ids, lengths = encoded_parts
    starts = lengths_to_offsets(lengths)
    sizes = lengths.astype(np.int32)[part_indices]
    id_batches = (
        ids[ranges(starts[part_indices[block]], sizes[block])]
        for block in blocks(sizes, _IDS_PER_BATCH)
    )
    return np.concatenate([ids[:0], *id_batches]), np.diff(
        lengths_to_offsets(sizes)[lengths_to_offsets(n_parts)]
    )
