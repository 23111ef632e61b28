"""Toxicity scoring with a learned lexicon and fuzzy matching for misspelled terms.

Each hit is scored by its term weight, edit distance and context: quoted terms and reported speech
are downweighted, while terms near a second-person word such as "you" are upweighted. A logistic
model converts the sum, density and maximum of a text's hit strengths into a probability.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, length

from airledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    count_pairs,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from airledger.llm.boosting import sigmoid
from airledger.llm.examples import sample_labelled_docs
from airledger.llm.jaccard_join import group_near_duplicates
from airledger.llm.levenshtein import LexiconAutomaton, compile_lexicon
from airledger.llm.texts import (
    Columns,
    TokenizedTexts,
    split_words,
    table_builder,
    iter_text_blocks,
    with_text_columns,
)
from airledger.session import scratch

# Context cues for mentions of a word, reported speech and direct address, in English, German,
# French and Spanish.
NAMING_WORDS = "word words term slur wort mot terme palabra".split()
REPORTING_WORDS = (
    NAMING_WORDS
    + (
        "said says wrote writes called calling quoted quote "
        "sagte schrieb nannte écrit dijo escribió llamó"
    ).split()
)
SECOND_PERSON_WORDS = (
    "you your you're yourself dich dein bist tu toi vous tú eres usted".split()
)

_CONTEXT_WORDS = 4
_QUOTED = 0.2
_REPORTED = 0.4
_ADDRESSED = 1.5
_PER_EDIT = 0.8
_MIN_TERM_WEIGHT = 0.5
_COPY_SHINGLE_WORDS, _COPY_SIMILARITY = 3, 0.5
# Sample weights are quantised to multiples of 1 / scale, so their sums are exact in any order.
_SAMPLE_WEIGHT_SCALE = 2**30
_MAX_TERM_LENGTH = 40
_BLOCK_BYTES = 2**22

# Prior coefficients: the intercept, then the sum, density and maximum of the hit strengths.
_PRIOR = (-4.0, 2.0, 8.0, 1.0)
_PRIOR_STRENGTH = 0.2
_FITTING_STEPS = 1000

_QUOTE = '"'
_QUOTATION_MARKS = '["“”„«»]'
# Punctuation separates words, except for letter substitutes, which are only trimmed from word ends.
_SEPARATORS = b"#%&()+,-./:;<=>?[\\]^_`{|}~"
_SUBSTITUTE_CHARS = "!$*@'‘’¡¿…"
_HITS_SCHEMA = "array<struct<position: long, word: string, term: string, edits: int, strength: double>>"


class Lexicon(NamedTuple):
    """Weighted terms, their fuzzy match confidence, and an allowlist of similar non-toxic words."""

    terms: pa.Array
    automaton: LexiconAutomaton
    weights: np.ndarray
    misspelling_trust: np.ndarray
    innocent: pa.Array


class ToxicityModel(NamedTuple):
    """A lexicon and the logistic regression coefficients for the features derived from its hits."""

    lexicon: Lexicon
    coefficients: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    known_terms: Sequence[str] = (),
    max_examples: int = 50_000,
    max_terms: int = 1_000,
) -> ToxicityModel:
    """Fit a lexicon and logistic model to ``text`` and its 0/1 ``label``, joined on ``doc_id``.

    Trains on at most ``max_examples`` labelled documents; see ``sample_labelled_docs`` for sampling
    and the handling of nulls and duplicate rows. Identical texts are deduplicated, and near-duplicates
    with the same label share a total weight of 1. The lexicon contains ``known_terms`` and up to
    ``max_terms`` words that mostly occur in toxic examples, with ties broken lexicographically.
    Without examples, only known terms make a text toxic.
    """
    with scratch(docs.sparkSession) as materialize:
        deduplicated = materialize(
            sample_labelled_docs(docs, labels, label, max_examples)
            .groupBy("text")
            .agg(F.max("label").alias("label"), F.min("doc_id").alias("doc_id"))
        )
        examples = deduplicated.join(
            broadcast(materialize(_compute_sample_weights(deduplicated))), "doc_id"
        )
        word_counts = materialize(_count_words(examples))
        weights = _learn_terms(examples, word_counts, max_terms)
        lexicon = build_lexicon(weights | {term.lower(): 1.0 for term in known_terms})
        lexicon = _learn_fuzzy_match_exemptions(lexicon, word_counts)

        def compute_features(texts: pa.Array) -> Columns:
            features, _ = _extract_features(texts, lexicon)
            return {
                "evidence": to_list_array(
                    features.ravel(), np.full(len(texts), len(_PRIOR))
                )
            }

        features_df = with_text_columns(
            examples, compute_features, "evidence array<double>", _BLOCK_BYTES
        )
        table = features_df.drop("text").toArrow().sort_by("doc_id")
    features = pc.list_flatten(table["evidence"]).to_numpy().reshape(-1, len(_PRIOR))
    coefficients = _fit_logistic(
        features, table["label"].to_numpy(), table["vote"].to_numpy()
    )
    return ToxicityModel(lexicon, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity_score`` (0 to 1) and ``toxic_hits``, computed over the full ``text``.

    Each hit has a token ``position`` (counting words and quotation marks), the matched ``word``, its
    lexicon ``term``, the edit distance ``edits`` and a context-adjusted ``strength``. Null or empty
    text scores like any other text without hits. Rows are scored independently with no shuffle, so
    duplicate rows get equal scores and empty input gives empty output. Other columns do not affect
    the score, and pass through unless an output column of the same name replaces them.
    """

    def score(texts: pa.Array) -> Columns:
        features, hits = _extract_features(texts, model.lexicon)
        logits = (features * model.coefficients).sum(axis=1)
        return {"toxicity_score": sigmoid(logits), "toxic_hits": hits}

    schema = f"toxicity_score double, toxic_hits {_HITS_SCHEMA}"
    return with_text_columns(docs, score, schema, _BLOCK_BYTES)


def build_lexicon(weights: dict[str, float]) -> Lexicon:
    """Build a lexicon allowing one edit for terms of 5 to 11 characters and two for longer terms."""
    terms = list(weights)
    automaton = compile_lexicon(
        terms, [(len(term) >= 5) + (len(term) >= 12) for term in terms]
    )
    term_array = pa.array(terms, pa.string())
    return Lexicon(
        term_array,
        automaton,
        np.array([*weights.values()]),
        np.ones(len(terms)),
        term_array[:0],
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words without punctuation, keeping quotation marks as tokens."""
    spaced = pc.replace_substring_regex(texts, _QUOTATION_MARKS, f" {_QUOTE} ")
    data, lengths = from_binary_array(spaced)
    cleaned = data.tobytes().translate(
        bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
    )
    words = split_words(
        to_binary_array(np.frombuffer(cleaned, np.uint8), lengths).view(pa.string())
    )
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), _SUBSTITUTE_CHARS
    ).dictionary_encode()
    return TokenizedTexts(
        normalized.indices.to_numpy()[words.ids], normalized.dictionary, words.lengths
    )


def _extract_features(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, pa.Array]:
    """Return each text's feature vector for the logistic model and its list of lexicon hits."""
    words = _tokenize(texts)
    term_ids, edits = lexicon.automaton.match(words.vocabulary)
    term_ids[np.asarray(pc.is_in(words.vocabulary, lexicon.innocent))] = -1
    positions = np.flatnonzero((term_ids >= 0)[words.ids])
    doc_offsets = lengths_to_offsets(words.lengths)
    doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
    word_ids = words.ids[positions]
    term_ids = term_ids[word_ids]
    edits = edits[word_ids]

    confidence = np.where(
        edits > 0, lexicon.misspelling_trust[term_ids] * _PER_EDIT**edits, 1
    )
    context_scores = _context_scores(
        words, positions, doc_offsets[doc_indices], doc_offsets[doc_indices + 1]
    )
    strengths = lexicon.weights[term_ids] * confidence * context_scores
    totals = np.bincount(doc_indices, strengths, len(texts))
    maxima = np.zeros(len(texts))
    np.maximum.at(maxima, doc_indices, strengths)
    density = np.tanh(50 * totals / (words.lengths + 50))
    hits = {
        "position": positions - doc_offsets[doc_indices],
        "word": words.vocabulary.take(word_ids),
        "term": lexicon.terms.take(term_ids),
        "edits": edits,
        "strength": strengths,
    }
    return (
        np.column_stack([np.ones(len(texts)), np.tanh(totals / 3), density, maxima]),
        to_list_array(
            pa.record_batch(hits).to_struct_array(),
            np.bincount(doc_indices, None, len(texts)),
        ),
    )


def _context_scores(
    words: TokenizedTexts, positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a multiplier per hit: below 1 if quoted or reported, above 1 if aimed at the reader."""

    def count_cues(
        cues: Sequence[str], start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        cue_positions = np.flatnonzero(
            np.asarray(pc.is_in(words.vocabulary, pa.array(cues)))[words.ids]
        )
        return np.searchsorted(cue_positions, end) - np.searchsorted(
            cue_positions, start
        )

    context_starts = np.maximum(positions - _CONTEXT_WORDS, starts)
    context_ends = np.minimum(positions + 1 + _CONTEXT_WORDS, ends)
    quoted = (count_cues([_QUOTE], starts, positions) % 2 == 1) & (
        count_cues([_QUOTE], positions, ends) > 0
    )
    # Treat "the word x" as quoted, since it only mentions x.
    quoted |= count_cues(NAMING_WORDS, np.maximum(positions - 1, starts), positions) > 0
    reported = count_cues(REPORTING_WORDS, context_starts, positions) > 0
    addressed = (
        count_cues(SECOND_PERSON_WORDS, context_starts, context_ends) > 0
    ) & ~quoted
    return _QUOTED**quoted * _REPORTED**reported * _ADDRESSED**addressed


def _compute_sample_weights(examples: DataFrame) -> DataFrame:
    """Return each ``doc_id``'s sample weight (``vote``), totalling 1 per near-duplicate group and label.

    A heavily duplicated text would otherwise make its rare words look toxic, or its insults harmless.
    """
    groups = group_near_duplicates(
        examples, shingle_words=_COPY_SHINGLE_WORDS, threshold=_COPY_SIMILARITY
    )
    members = examples.select("doc_id", "label").join(groups, "doc_id")
    group_sizes = members.groupBy("component_id", "label").agg(
        expr("count(*) AS n_copies")
    )
    return members.join(broadcast(group_sizes), ["component_id", "label"]).selectExpr(
        "doc_id",
        f"ceil({_SAMPLE_WEIGHT_SCALE} / n_copies) / {_SAMPLE_WEIGHT_SCALE} AS vote",
    )


def _count_words(examples: DataFrame) -> DataFrame:
    """Return the weighted document frequency of each ``word`` in ``toxic`` and ``clean`` examples."""
    schema = "word string, toxic double, clean double"
    build_table = table_builder(schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                label_rows = batch.filter(pc.equal(batch["label"], label))
                remaining_weights = label_rows["vote"].to_numpy()
                for words in map(
                    _tokenize, iter_text_blocks(label_rows["text"], _BLOCK_BYTES)
                ):
                    sample_weights, remaining_weights = np.split(
                        remaining_weights, [len(words.lengths)]
                    )
                    doc_indices, word_ids, _ = count_pairs(
                        lengths_to_row_indices(words.lengths), words.ids
                    )
                    totals = np.bincount(word_ids, sample_weights[doc_indices])
                    counts = {"toxic": totals * label, "clean": totals * (1 - label)}
                    yield from build_table(
                        {"word": words.vocabulary} | counts
                    ).to_batches()

    return (
        examples.mapInArrow(count_partition, schema)
        .filter(length("word").between(2, _MAX_TERM_LENGTH))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _learn_terms(
    examples: DataFrame, word_counts: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return the words most strongly associated with toxic examples, and their weights.

    The weight is the normalised excess of the word's smoothed toxic rate over the base rate.
    """
    base_rate = examples.agg(
        expr("coalesce(sum(label * vote) / (sum(vote) + 1), 0)")
    ).first()[0]
    excess_rate = (expr("toxic / (toxic + clean + 2)") - base_rate) / (1 - base_rate)
    return dict(
        word_counts.select("word", excess_rate.alias("weight"))
        .filter(col("weight") >= _MIN_TERM_WEIGHT)
        .orderBy(desc("weight"), "word")
        .limit(max_terms)
        .collect()
    )


def _learn_fuzzy_match_exemptions(lexicon: Lexicon, word_counts: DataFrame) -> Lexicon:
    """Allowlist the fuzzy matches that the training examples show to be non-toxic.

    Confidence in an unseen variant is the smoothed fraction of the term's known variants that are toxic.
    """

    def match_terms(words: pa.Array) -> Columns:
        return dict(zip(("term", "edits"), lexicon.automaton.match(words)))

    fuzzy_matches = (
        with_text_columns(
            word_counts.withColumnRenamed("word", "text"),
            match_terms,
            "term int, edits int",
        )
        .filter("term >= 0 AND edits > 0")
        .selectExpr("text", "term", "clean >= toxic AS innocent")
        .toArrow()
    )
    count_by_term = partial(
        np.bincount, fuzzy_matches["term"].to_numpy(), minlength=len(lexicon.terms)
    )
    return lexicon._replace(
        misspelling_trust=1
        - count_by_term(fuzzy_matches["innocent"].to_numpy()) / (count_by_term() + 1),
        innocent=fuzzy_matches["text"]
        .filter(fuzzy_matches["innocent"])
        .combine_chunks(),
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression, L2-regularised towards the prior.

    The Newton steps use a fixed upper bound on the Hessian, so they cannot overshoot.
    """
    hessian_bound = (features.T * sample_weights) @ features / 4
    inverse_hessian = np.linalg.inv(
        hessian_bound + _PRIOR_STRENGTH * np.eye(len(_PRIOR))
    )
    coefficients = np.array(_PRIOR)
    for _ in range(_FITTING_STEPS):
        errors = (sigmoid(features @ coefficients) - labels) * sample_weights
        coefficients -= inverse_hessian @ (
            errors @ features + _PRIOR_STRENGTH * (coefficients - _PRIOR)
        )
    return coefficients
