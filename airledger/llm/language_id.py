"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Text is parsed greedily, left to right, into the longest phrases found in a language's sample text.
Each phrase can be encoded as an offset into the sample, so the phrase count times the log of the
sample length estimates the cross-entropy. The language with the lowest estimate is predicted.
"""

import zlib
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64

from airledger.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    span_mask,
)
from airledger.llm.examples import prefilter_sample_candidates
from airledger.llm.texts import Columns, sanitize_text, with_text_columns

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_SPACE = ord(" ")
_PASSAGE_WORDS = 16
# Texts are split into segments of this size for vectorised parsing. Phrases cannot span segments.
SEGMENT_BYTES = 256


class SuffixAutomaton(NamedTuple):
    """Suffix automaton that accepts every substring of a sample, stored as a flat transition table.

    A state is its row offset in ``moves``, and ``columns`` maps each byte to a column index.
    If a byte cannot extend the current match, the entry is the bitwise complement of the state
    reached by starting a new phrase with that byte.
    """

    moves: np.ndarray
    columns: np.ndarray
    bits_per_phrase: float


def fit_language_identifier(
    docs: DataFrame, *, max_examples: int = 500, sample_bytes: int = 2**15
) -> dict[str, SuffixAutomaton]:
    """Build a suffix automaton for each value of ``lang`` from the ``text`` labelled with it.

    Up to ``max_examples`` documents per language are sampled by id hash. Their distinct passages
    are concatenated in hash order and truncated to ``sample_bytes``; only this sample is collected
    to the driver. Rows with a null language or no letters are ignored, and duplicate rows add no
    passages. Returns an empty dict if there are no examples.
    """
    sample_window = Window.partitionBy("lang").orderBy(
        xxhash64("doc_id"), xxhash64("text")
    )
    labelled = docs.select(
        "doc_id", col("lang").cast("string"), sanitize_text()
    ).filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    examples = (
        prefilter_sample_candidates(labelled, max_examples, col("lang"))
        .withColumn("turn", row_number().over(sample_window))
        .filter(col("turn") <= max_examples)
    )

    def build_sample(group: pa.Table) -> pa.Table:
        text = _build_sample_text(group["text"].combine_chunks(), sample_bytes)
        return pa.table({"lang": group["lang"][:1], "sample": [text]})

    samples = (
        examples.groupBy("lang")
        .applyInArrow(build_sample, "lang string, sample binary")
        .collect()
    )
    return {lang: build_automaton(bytes(text)) for lang, text in sorted(samples)}


def identify_language(
    docs: DataFrame, automata: dict[str, SuffixAutomaton]
) -> DataFrame:
    """Predict the language of each full ``text`` by lowest normalised phrase count.

    Adds ``lang_pred``, ``lang_score`` (confidence from 0 to 1) and ``lang_entropy`` (bits per
    byte). Ties are broken by language name. The result is ``und`` with score 0 and null entropy
    if the text is null or has no letters, or if ``automata`` is empty.

    Rows are parsed independently without a shuffle, so duplicate rows get identical results and
    empty input gives empty output. Other columns pass through unused, except that output columns
    overwrite existing columns of the same name.
    """
    schema = "lang_pred string, lang_score double, lang_entropy double"
    return with_text_columns(
        docs, partial(_predict_languages, automata=automata), schema, 2**21
    )


def build_automaton(sample: bytes) -> SuffixAutomaton:
    """Build a suffix automaton incrementally (Blumer et al., 1985) and flatten it into a table."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = edges[state][byte]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(edges)
        edges.append(dict(edges[target]))
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and edges[state].get(byte) == target:
            edges[state][byte] = clone
            state = suffix_links[state]

    alphabet = sorted(edges[0])
    columns = np.zeros(256, dtype=np.int32)
    columns[alphabet] = 1 + np.arange(len(alphabet))
    transitions = np.zeros((len(edges), 1 + len(alphabet)), dtype=np.int32)
    for row, state_edges in zip(transitions, edges):
        for byte, target in state_edges.items():
            row[columns[byte]] = target * len(row)
    transitions = np.where(transitions > 0, transitions, ~transitions[0])
    return SuffixAutomaton(
        transitions.ravel(), columns, float(np.log2(len(sample) + 256))
    )


def count_phrases(
    data: np.ndarray, lengths: np.ndarray, automata: list[SuffixAutomaton]
) -> np.ndarray:
    """Count phrases per text and automaton. Each unknown byte counts as one phrase."""
    n_segments = -(-lengths // SEGMENT_BYTES)
    offsets = lengths_to_offsets(n_segments) * SEGMENT_BYTES
    valid_mask = span_mask(offsets[:-1], offsets[:-1] + lengths, offsets[-1])
    padded = np.zeros(len(valid_mask), dtype=np.uint8)
    padded[valid_mask] = data
    bytes_by_step, valid_mask = (
        array.reshape(-1, SEGMENT_BYTES).T.copy() for array in (padded, valid_mask)
    )

    counts = np.zeros((len(lengths), len(automata)))
    for automaton_counts, automaton in zip(counts.T, automata):
        states = np.zeros(bytes_by_step.shape[1], dtype=np.int32)
        n_phrases = np.zeros(bytes_by_step.shape[1], dtype=np.int32)
        for step_bytes, is_valid in zip(bytes_by_step, valid_mask):
            next_states = automaton.moves.take(
                states + automaton.columns.take(step_bytes)
            )
            n_phrases += ((next_states < 0) | (states == 0)) & is_valid
            states = np.maximum(next_states, ~next_states)
        automaton_counts[:] = np.bincount(
            lengths_to_row_indices(n_segments), n_phrases, len(lengths)
        )
    return counts


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse runs of ASCII non-letters to one space, dropping leading runs."""
    data, lengths = from_binary_array(pc.utf8_lower(texts))
    offsets = lengths_to_offsets(lengths)
    is_letter = (data >= 128) | (data >= ord("a")) & (data <= ord("z"))
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    n_dropped = np.diff(np.searchsorted(np.flatnonzero(~keep_mask), offsets))
    return np.maximum(data * is_letter, _SPACE)[keep_mask], lengths - n_dropped


def _build_sample_text(texts: pa.Array, max_bytes: int) -> bytes:
    data, lengths = _normalise_texts(pc.unique(texts))
    passages = set()
    for text in np.split(data, lengths_to_offsets(lengths)[1:-1]):
        words = text.tobytes().split()
        starts = range(0, len(words), _PASSAGE_WORDS)
        passages.update(
            b" ".join(words[start : start + _PASSAGE_WORDS]) for start in starts
        )
    return b" ".join(
        sorted(passages, key=lambda passage: (zlib.crc32(passage), passage))
    )[:max_bytes]


def _predict_languages(
    texts: pa.Array, automata: dict[str, SuffixAutomaton]
) -> Columns:
    languages = sorted(automata) or [UNDETERMINED]
    is_classifiable = np.asarray(pc.match_substring_regex(texts, _LETTER)) & bool(
        automata
    )
    parsers = [automata.get(lang) or build_automaton(b"") for lang in languages]
    data, lengths = _normalise_texts(texts)
    bits_per_phrase = np.array([parser.bits_per_phrase for parser in parsers])
    bits = count_phrases(data, lengths, parsers) * bits_per_phrase
    min_bits = bits.min(axis=1)
    # Each additional phrase reduces a language's likelihood by a factor of e.
    odds = np.exp((min_bits[:, None] - bits) / bits_per_phrase.mean())
    return {
        "lang_pred": np.where(
            is_classifiable, np.array(languages)[bits.argmin(axis=1)], UNDETERMINED
        ),
        "lang_score": is_classifiable / odds.sum(axis=1),
        "lang_entropy": pa.array(
            min_bits / np.maximum(lengths, 1), mask=~is_classifiable
        ),
    }
