import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from airledger.llm.gru import END, Network, backpropagate, log_likelihoods
from airledger.llm.lm_scoring import fit_language_model, score_likelihood
from airledger.llm.queries import likelihood_scores
from tests.compare import assert_same_rows, collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    tokenize_lowercase,
    generate_text,
    read_rows,
)


def compute_unigram_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*tokenize_lowercase(text), None]
    )
    total = counts.total() + len(counts) + 1
    for text in texts:
        token_counts = [counts[token] for token in [*tokenize_lowercase(text), None]]
        yield len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((n + 1) / total) for n in token_counts
        )


def make_random_network():
    n_weights = len(Network(3, 4).weights)
    return Network(3, 4, np.random.default_rng(0).normal(scale=0.7, size=n_weights))


def score_document_naive(network, document):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(network.hidden), 0.0
    for previous, symbol in zip([END, *document], document):
        input_proj = (
            network.from_input @ network.embedding[previous] + network.gate_bias[:, 0]
        )
        input_proj = input_proj.reshape(3, -1)
        hidden_proj = (network.from_state @ state).reshape(3, -1)
        reset_gate, update_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, network.n_classes)
        total += log_softmax(network.to_class @ state + network.class_bias[:, 0])[
            class_id
        ]
        total += log_softmax(
            network.to_member[class_id] @ state + network.member_bias[class_id, :, 0]
        )[member_id]
    return total


def test_gradients_match_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(1)
    window = *rng.integers(0, 9, (2, 6, 5)), rng.normal(size=(4, 5))
    loss, gradients, _ = backpropagate(network, *window)
    perturbed_losses = [
        backpropagate(
            network.with_weights(network.weights + 1e-7 * unit_vector), *window
        )[0]
        for unit_vector in np.eye(len(gradients))
    ]
    assert np.allclose((np.array(perturbed_losses) - loss) / 1e-7, gradients, atol=1e-4)


def test_hidden_state_persists_across_windows_and_resets_per_document():
    network = make_random_network()
    rng = np.random.default_rng(2)
    docs = [[*rng.integers(1, 9, size), END] for size in (3, 0, 9_000, 2_500, 3)]
    actual = log_likelihoods(
        network, np.concatenate(docs), np.array([len(doc) for doc in docs])
    )
    assert np.allclose(
        actual, [score_document_naive(network, doc) for doc in docs], rtol=1e-9
    )


def test_unigram_baseline_is_exact_and_gru_outperforms_it_on_sample_corpus(
    spark, sample_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out]
    n_train_tokens = sum(len(tokenize_lowercase(text)) + 1 for text in train_texts)
    results = index_by_id(likelihood_scores(spark, sample_dir))

    for doc_id, expected in zip(
        texts, compute_unigram_scores(train_texts, texts.values())
    ):
        row = results[doc_id]
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == pytest.approx(
            expected
        )
        assert (row["held_out"], row["train_tokens"]) == (
            doc_id in held_out,
            n_train_tokens,
        )
    gain = sum(
        results[doc_id]["score"] - results[doc_id]["base_score"] for doc_id in held_out
    )
    assert gain > 0.2 * sum(results[doc_id]["n_tokens"] for doc_id in held_out)


def test_shuffling_words_increases_perplexity(spark):
    cycle = [f"w{i}" for i in range(12)] * 20
    model = fit_language_model(
        make_documents_df(spark, [" ".join(cycle)] * 300).coalesce(2), n_classes=5
    )
    texts = [" ".join(cycle), " ".join(random.Random(0).sample(cycle, len(cycle)))]
    results = index_by_id(score_likelihood(make_documents_df(spark, texts), model))
    assert results[0]["perplexity"] < 3 and results[1]["perplexity"] > 12


def test_scores_edge_case_rows_and_words_outside_frequent_vocabulary(spark):
    train_texts = (
        [generate_text(seed, 200) for seed in range(20)]
        + EDGE_CASE_TEXTS
        + ["x" * 100] * 2
    )
    model = fit_language_model(
        make_documents_df(spark, train_texts), n_classes=4, max_frequent_words=30
    )
    assert len(model.vocabulary.words) <= 31
    assert model.symbol_masses.sum() == model.n_tokens + model.n_distinct + 4

    texts = [
        *EDGE_CASE_TEXTS,
        "X" * 100 + " unseen",
        generate_text("long", 30_000),
        train_texts[0],
        train_texts[0],
    ]
    docs = make_documents_df(spark, [(None, text) for text in texts])
    scored_df = score_likelihood(
        docs.withColumns({"row": lit(1), "n_tokens": lit("x")}), model
    )
    columns = ("n_tokens", "n_known", "unigram_log_probability")
    expected = [
        dict(zip(columns, row)) for row in compute_unigram_scores(train_texts, texts)
    ]
    assert_same_rows(scored_df.select(*columns), expected)
    assert all(
        -math.inf < row["log_probability"] < 0 for row in collect_records(scored_df)
    )


def test_model_fit_on_empty_corpus_returns_finite_scores(spark):
    model = fit_language_model(make_documents_df(spark, []))
    scored_df = score_likelihood(make_documents_df(spark, ["two words"]), model)
    assert values(scored_df, "n_tokens", "n_known", "unigram_log_probability") == [
        (3, 0, 0.0)
    ]
    assert math.isfinite(values(scored_df, "log_probability")[0])
