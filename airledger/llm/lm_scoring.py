"""Document likelihood scoring with a recurrent language model trained on the corpus.

Each text is tokenized into ASCII-lowercased words followed by an end token. The most frequent words
have dedicated symbols; all others are bucketed by word shape, a hash of their first and last byte.
A shared symbol's probability is split among its words by their add-one smoothed training counts,
with one pseudocount reserved for unseen words. Every word contributes to the score.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from airledger.llm.arrays import (
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from airledger.llm.gru import END, Network, Trainer, init_network, log_likelihoods
from airledger.llm.texts import (
    Columns,
    TokenizedTexts,
    split_words,
    table_builder,
    iter_text_blocks,
    sanitize_text,
    with_text_columns,
)
from airledger.session import materialize, scratch

_END_TOKEN = ""
_MAX_FREQUENT_WORD_LENGTH = 64
_BLOCK_BYTES = 2**23
# Cumulative fractions of the documents after which per-task weights are averaged. Averaging is
# more frequent early in training so that all tasks converge towards the same solution.
_AVERAGING_POINTS = (0.04, 0.2, 1.0)


class Vocabulary(NamedTuple):
    """The end token followed by frequent ``words`` by descending count, held in task memory."""

    words: pa.Array
    counts: np.ndarray
    n_named: int
    n_shapes: int


class LanguageModel(NamedTuple):
    """Trained network with its vocabulary, rare-word counts and corpus totals."""

    network: Network
    vocabulary: Vocabulary
    rare_counts: DataFrame
    symbol_masses: np.ndarray
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame,
    *,
    hidden: int = 24,
    n_classes: int = 40,
    learning_rate: float = 0.02,
    max_frequent_words: int = 2**19,
) -> LanguageModel:
    """Count all tokens in ``text`` and train the network for one epoch.

    The network has ``hidden`` units and predicts ``n_classes`` classes of ``n_classes`` symbols
    each. Partitions are trained independently and their models averaged, weighted by token count,
    so the network varies slightly with partitioning while the counts do not. At most
    ``max_frequent_words`` word counts are collected to the driver; the rest stay in a DataFrame
    and are joined at scoring time.

    A null text yields only the end token, and duplicate rows are all counted. Columns other than
    ``doc_id`` and ``text`` are ignored. Empty input gives an untrained model.
    """
    texts = docs.select("doc_id", sanitize_text())
    n_shapes = n_classes**2 // 4
    n_named = n_classes**2 - n_shapes
    with scratch(docs.sparkSession) as store:
        counts = store(_count_tokens(texts.select("text"), n_shapes))
        is_frequent = _is_frequent(counts, max_frequent_words)
        frequent_counts = counts.filter(is_frequent).toArrow()
        rare_counts = materialize(counts.filter(~is_frequent).select("word", "n"))
        shape_totals = counts.groupBy("shape").agg(F.sum("n"), count("*")).collect()

    is_end = pc.equal(frequent_counts["word"], _END_TOKEN)
    words = frequent_counts.filter(pc.invert(is_end)).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    vocabulary = Vocabulary(
        pa.concat_arrays([pa.array([_END_TOKEN]), *words["word"].chunks]),
        np.append(
            frequent_counts["n"].filter(is_end).to_numpy().sum(), words["n"].to_numpy()
        ),
        n_named,
        n_shapes,
    )
    masses = _sum_smoothed_counts(vocabulary, shape_totals)
    network = _train(
        texts, vocabulary, init_network(n_classes, hidden, masses), learning_rate
    )
    n_tokens, n_distinct = (
        sum(row[col_index] for row in shape_totals) for col_index in (1, 2)
    )
    return LanguageModel(network, vocabulary, rare_counts, masses, n_tokens, n_distinct)


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each full ``text``.

    Returns one row per input row with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``log_probability``, per-token ``perplexity`` and ``unigram_log_probability`` (an
    add-one smoothed baseline). The hidden state is carried through the entire text, whatever its
    length. A null text yields only the end token. Rows with null or duplicate ids are scored
    independently, empty input gives empty output, and other columns are ignored.
    """
    score_batch = partial(
        _compute_partial_scores,
        network=model.network,
        vocabulary=model.vocabulary,
        masses=model.symbol_masses,
    )
    schema = "n_tokens long, n_known long, log_counts double, log_shares double, rare array<string>"
    with scratch(docs.sparkSession) as store:
        # The generated row ids are a stable join key because they are materialized before use.
        partial_scores = store(
            with_text_columns(
                docs.select("doc_id", "text"), score_batch, schema, 2 * _BLOCK_BYTES
            )
            .drop("text")
            .withColumn("row", monotonically_increasing_id())
        )
        rare_scores = (
            partial_scores.selectExpr("row", "explode(rare) AS word")
            .join(model.rare_counts.hint("merge"), "word")
            .groupBy("row")
            .agg(
                expr("count(*) AS n_rare"), expr("sum(log10(n + 1)) AS rare_log_counts")
            )
        )
        log_counts = expr("log_counts + coalesce(rare_log_counts, 0)")
        log_total = math.log10(model.n_tokens + model.n_distinct + 1)
        log_probability = log_counts + col("log_shares")
        return materialize(
            partial_scores.join(rare_scores, "row", "left").select(
                "doc_id",
                "n_tokens",
                expr("n_known + coalesce(n_rare, 0) AS n_known"),
                log_probability.alias("log_probability"),
                F.pow(10, -log_probability / col("n_tokens")).alias("perplexity"),
                (log_counts - col("n_tokens") * log_total).alias(
                    "unigram_log_probability"
                ),
            )
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    ids = np.insert(words.ids, np.cumsum(words.lengths), len(words.vocabulary))
    end_token = pa.array([_END_TOKEN], words.vocabulary.type)
    return TokenizedTexts(
        ids, pa.concat_arrays([words.vocabulary, end_token]), words.lengths + 1
    )


def _compute_word_shapes(words: pa.Array, n_shapes: int) -> np.ndarray:
    """Hash each word's first and last byte into a shape id, a proxy for language and punctuation."""
    data, lengths = from_binary_array(words)
    offsets = lengths_to_offsets(lengths)
    data = np.append(data, np.uint8(0))
    shapes = data[offsets[:-1]].astype(np.int64) * 131 + data[offsets[1:] - 1]
    return np.where(lengths > 0, shapes % n_shapes, 0)


def _encode_words(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary index (-1 if out of vocabulary) and symbol id."""
    indices = pc.index_in(words, vocabulary.words).fill_null(-1).to_numpy()
    shape_symbols = vocabulary.n_named + _compute_word_shapes(
        words, vocabulary.n_shapes
    )
    symbols = np.where(
        (indices >= END) & (indices < vocabulary.n_named), indices, shape_symbols
    )
    return indices, symbols.astype(
        np.min_scalar_type(vocabulary.n_named + vocabulary.n_shapes)
    )


def _count_tokens(texts: DataFrame, n_shapes: int) -> DataFrame:
    schema = "word string, shape int, n long"
    build_table = table_builder(schema)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, words, _ in map(
                _tokenize, iter_text_blocks(batch["text"], 2 * _BLOCK_BYTES)
            ):
                counts = {
                    "word": words,
                    "shape": _compute_word_shapes(words, n_shapes),
                    "n": np.bincount(ids),
                }
                yield from build_table(counts).to_batches()

    return (
        texts.mapInArrow(count_partition_tokens, schema)
        .groupBy("word", "shape")
        .agg(F.sum("n").alias("n"))
    )


def _is_frequent(counts: DataFrame, max_words: int) -> Column:
    """Build a predicate for the end token and up to ``max_words`` most frequent short words.

    N tokens have fewer than sqrt(2N) distinct counts, so the histogram is small enough to collect.
    """
    is_short = octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH
    histogram = (
        counts.filter(is_short)
        .groupBy("n")
        .count()
        .toArrow()
        .sort_by([("n", "descending")])
    )
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_words
    ]
    return (col("word") == _END_TOKEN) | is_short & (
        col("n") > int(excluded_counts.max(initial=0))
    )


def _sum_smoothed_counts(vocabulary: Vocabulary, shape_totals: list) -> np.ndarray:
    """Sum the add-one smoothed word counts for each symbol."""
    word_masses = vocabulary.counts[: vocabulary.n_named] + 1
    shape_masses = np.ones(vocabulary.n_shapes)
    for shape, n_tokens, n_words in shape_totals:
        shape_masses[shape] += n_tokens + n_words
    np.subtract.at(
        shape_masses,
        _compute_word_shapes(vocabulary.words[: len(word_masses)], vocabulary.n_shapes),
        word_masses,
    )
    return np.concatenate(
        [word_masses, np.zeros(vocabulary.n_named - len(word_masses)), shape_masses]
    )


def _train(
    texts: DataFrame, vocabulary: Vocabulary, network: Network, rate: float
) -> Network:
    training_vocab = vocabulary._replace(
        words=pa.array(vocabulary.words[: vocabulary.n_named].to_pylist()), counts=None
    )
    hash_fraction = pmod(xxhash64("doc_id"), lit(2**20)) / 2**20
    for start, end in zip((0, *_AVERAGING_POINTS), _AVERAGING_POINTS):
        train_fn = partial(
            _train_partition, network=network, vocabulary=training_vocab, rate=rate
        )
        averaged_weights = (
            texts.filter((hash_fraction >= start) & (hash_fraction < end))
            .mapInArrow(train_fn, "place int, weight float, n_tokens long")
            .groupBy("place")
            .agg(expr("sum(double(weight) * n_tokens) / sum(n_tokens) AS weight"))
            .toArrow()
        )
        if averaged_weights.num_rows:
            network = network.with_weights(
                averaged_weights.sort_by("place")["weight"].to_numpy()
            )
    return network


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    network: Network,
    vocabulary: Vocabulary,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    trainer, n_tokens = Trainer(network, rate), 0
    for batch in batches:
        for tokens in map(_tokenize, iter_text_blocks(batch["text"], _BLOCK_BYTES)):
            trainer.learn(_encode_words(tokens.vocabulary, vocabulary)[1][tokens.ids])
            n_tokens += len(tokens.ids)
    if n_tokens:
        weights = trainer.network.weights
        columns = [
            np.arange(len(weights), dtype=np.int32),
            weights,
            np.full(len(weights), n_tokens),
        ]
        yield pa.record_batch(columns, ["place", "weight", "n_tokens"])


def _compute_partial_scores(
    texts: pa.Array, network: Network, vocabulary: Vocabulary, masses: np.ndarray
) -> Columns:
    """Compute each text's task-local score terms and list the rare words whose counts need a join."""
    tokens = _tokenize(texts)
    vocab_indices, symbols = _encode_words(tokens.vocabulary, vocabulary)
    counts = np.where(vocab_indices >= 0, vocabulary.counts[vocab_indices], 0)
    is_rare = (vocab_indices < 0)[tokens.ids]

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            word_values[tokens.ids],
            lengths_to_offsets(tokens.lengths)[:-1],
            dtype=float,
        )

    symbol_log_probs = log_likelihoods(
        network, symbols[tokens.ids], tokens.lengths
    ) / math.log(10)
    n_rare = np.bincount(
        lengths_to_row_indices(tokens.lengths)[is_rare], minlength=len(texts)
    )
    return {
        "n_tokens": tokens.lengths,
        "n_known": sum_per_text(counts > 0),
        "log_counts": sum_per_text(np.log10(counts + 1)),
        "log_shares": symbol_log_probs - sum_per_text(np.log10(masses[symbols])),
        "rare": to_list_array(tokens.vocabulary.take(tokens.ids[is_rare]), n_rare),
    }
