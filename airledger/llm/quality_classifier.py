"""Document quality classifier: boosted trees over language-agnostic text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airledger.llm.arrays import (
    to_list_array,
    run_start_mask,
    count_pairs,
    lengths_to_row_indices,
)
from airledger.llm.boosting import BoostedTrees, fit_boosted_trees
from airledger.llm.examples import sample_labelled_docs
from airledger.llm.texts import (
    Columns,
    byte_histograms,
    count_distinct,
    split_lines,
    split_words,
    with_text_columns,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&|<>",
    "other_punctuation": b"\"'()+-/=@[\\]^_`{}~",
    "beyond_ascii": bytes(range(128, 256)),
}


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 50_000,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.1,
) -> BoostedTrees:
    """Fit a classifier that predicts the 0/1 ``label`` from ``text``, joining on ``doc_id``.

    Trains on at most ``max_examples`` labelled documents; see ``sample_labelled_docs`` for how they
    are sampled and how nulls and duplicate rows are handled. Features are collected to the driver,
    but texts are not. Ties between splits go to the first one, so the model does not depend on
    input partitioning. With no training examples, the model scores every text 0.5.
    """
    n_features = len(compute_document_statistics(pa.array([""])))

    def extract_features(texts: pa.Array) -> Columns:
        return {
            "features": to_list_array(
                _build_feature_matrix(texts).ravel(), np.full(len(texts), n_features)
            )
        }

    examples = sample_labelled_docs(docs, labels, label, max_examples)
    features_df = with_text_columns(
        examples, extract_features, "features array<double>"
    ).drop("text")
    table = features_df.toArrow().sort_by("doc_id")
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, n_features)
    return fit_boosted_trees(
        features, table["label"].to_numpy(), n_trees, depth, learning_rate
    )


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``quality_score``, the predicted probability that the full ``text`` has label 1.

    A null text is treated as empty, so its features are all zero. Rows are scored independently and
    without a shuffle, so duplicate rows get the same score and empty input yields empty output.
    Other columns pass through unused, except that an existing ``quality_score`` is overwritten.
    """

    def score_batch(texts: pa.Array) -> Columns:
        return {"quality_score": model.probabilities(_build_feature_matrix(texts))}

    return with_text_columns(docs, score_batch, "quality_score double")


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the model features keyed by name, each with one value per text."""
    return (
        _compute_byte_statistics(texts)
        | _compute_word_statistics(texts)
        | _compute_line_statistics(texts)
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values()))


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    histograms = byte_histograms(texts)
    n_bytes = histograms.sum(axis=1)
    frequencies = histograms / np.maximum(n_bytes, 1)[:, None]
    entropy = -(frequencies * np.log2(np.where(histograms > 0, frequencies, 1))).sum(
        axis=1
    )
    return {"n_bytes": n_bytes, "byte_entropy": entropy} | {
        f"{name}_share": histograms[:, list(byte_values)].sum(axis=1)
        / np.maximum(n_bytes, 1)
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    row_indices = lengths_to_row_indices(words.lengths)
    n_words = np.maximum(words.lengths, 1)
    term_rows, term_ids, term_counts = count_pairs(row_indices, words.ids)

    def rate_per_word(
        value_rows: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(value_rows, values, len(texts)) / n_words

    def mean(vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return rate_per_word(
            term_rows, np.asarray(vocab_values)[term_ids] * term_counts
        )

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy().astype(float)
    mean_length = mean(word_lengths)
    top_word_counts = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(top_word_counts, term_rows, term_counts)
    bigram_ends = np.flatnonzero(~run_start_mask(row_indices))
    prev_ids = words.ids[bigram_ends - 1].astype(np.int64)
    next_ids = words.ids[bigram_ends]
    _, bigram_ids = np.unique(prev_ids << 32 | next_ids, return_inverse=True)
    bigram_rows, _, bigram_counts = count_pairs(row_indices[bigram_ends], bigram_ids)
    return {
        "n_words": words.lengths,
        "mean_word_length": mean_length,
        "word_length_variance": mean(word_lengths**2) - mean_length**2,
        "short_word_share": mean(word_lengths <= 3),
        "long_word_share": mean(word_lengths > 20),
        "plain_word_share": mean(pc.utf8_is_alpha(words.vocabulary)),
        "shouted_word_share": mean(pc.utf8_is_upper(words.vocabulary)),
        "capitalised_word_share": mean(pc.utf8_is_title(words.vocabulary)),
        "distinct_word_share": rate_per_word(term_rows),
        "top_word_share": top_word_counts / n_words,
        "doubled_word_share": rate_per_word(
            row_indices[bigram_ends], prev_ids == next_ids
        ),
        "repeated_pair_share": rate_per_word(bigram_rows, bigram_counts - 1),
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = split_lines(texts)
    row_indices = lengths_to_row_indices(lines.lengths)
    n_lines = np.maximum(lines.lengths, 1)
    trimmed = pc.ascii_trim_whitespace(lines.vocabulary)
    line_lengths = pc.binary_length(trimmed).to_numpy()
    ends_with_punct = (
        pc.binary_length(pc.ascii_rtrim(trimmed, '.!?"')).to_numpy() < line_lengths
    )

    def mean(line_values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, line_values[lines.ids], len(texts)) / n_lines

    return {
        "mean_line_length": mean(line_lengths),
        "short_line_share": mean(line_lengths < 30),
        "closed_line_share": mean(ends_with_punct),
        "repeated_line_share": (lines.lengths - count_distinct(lines)) / n_lines,
    }
