"""Tests for toxicity scoring. The insults are synthetic test data."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from airledger.llm.levenshtein import compile_lexicon
from airledger.llm.queries import toxicity_scores
from airledger.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    generate_text,
    read_rows,
    table,
)

INSULTS = ["nitwit", "dolthead", "clodpole"]


def edit_distance(source, target):
    row = range(len(target) + 1)
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def fit_model(spark, clean, toxic):
    labels = [
        (doc_id, None, int(doc_id >= len(clean)))
        for doc_id in range(len(clean + toxic))
    ]
    return fit_toxicity_model(
        make_documents_df(spark, clean + toxic), table(spark, "labels", labels)
    )


@pytest.fixture(scope="module")
def model(spark):
    clean = [generate_text(seed, 30) for seed in range(200)] + ["a bolthead holds it"]
    toxic = [
        f"{generate_text(-seed, 30)} {INSULTS[seed % 3]} {INSULTS[seed % 2]}"
        for seed in range(1, 40)
    ]
    near_duplicates = [
        f"{generate_text('copied', 400)} nitwit dolthead {i}" for i in range(20)
    ]
    texts = clean + toxic + near_duplicates
    labels = [(i, None, int(i >= len(clean))) for i in range(len(texts))]
    return fit_toxicity_model(
        make_documents_df(spark, texts), table(spark, "labels", labels)
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=5
    ),
    st.lists(st.text("abé😀", max_size=8), min_size=1, max_size=30),
)
def test_levenshtein_automaton_finds_nearest_term(max_edits_by_term, words):
    terms, edits = compile_lexicon(
        list(max_edits_by_term), list(max_edits_by_term.values())
    ).match(pa.array(words))
    for word, actual in zip(words, zip(edits, terms)):
        candidates = [
            (edit_distance(word, term), term_id)
            for term_id, (term, max_edits) in enumerate(max_edits_by_term.items())
            if edit_distance(word, term) <= max_edits
        ]
        assert actual == min(candidates, default=(0, -1))


def test_lexicon_includes_insults_and_excludes_benign_words_from_near_duplicates(model):
    assert sorted(model.lexicon.terms.to_pylist()) == sorted(INSULTS)


def test_learns_all_insults_when_a_third_of_examples_are_near_duplicates(spark):
    clean = [generate_text(seed, 30) for seed in range(200)]
    toxic = [f"{clean[i]} {INSULTS[i % 3]}" for i in range(40)]
    near_duplicates = [
        f"{generate_text('copied', 400)} nitwit dolthead {i}" for i in range(120)
    ]
    model = fit_model(spark, clean, toxic + near_duplicates)
    assert sorted(model.lexicon.terms.to_pylist()) == sorted(INSULTS)
    scored_df = score_toxicity(
        make_documents_df(spark, ["you nitwit", generate_text("copied", 400)]), model
    )
    assert values(scored_df.filter("toxicity_score >= 0.7"), "doc_id") == [0]


def test_learns_lexicon_from_texts_with_many_insults(spark):
    insults = [f"nitwit{i}" for i in range(40)]
    clean = [generate_text(seed, 30) for seed in range(60)]
    toxic = [" ".join(random.Random(seed).sample(insults, 35)) for seed in range(10)]
    assert sorted(fit_model(spark, clean, toxic).lexicon.terms.to_pylist()) == sorted(
        insults
    )


def test_flags_misspelled_insults_but_not_quotations(spark, model):
    abusive = [
        "What a nitwit, a real dolthead.",
        "You N1TWIT!! you dolthed",
        "you cl*dpole",
    ]
    harmless = [
        'The sign read "nitwit" and “real dolthead” in red.',
        "The word nitwit is old, as is the term dolthead, and few people still use either today.",
        "Tighten that bolthead and the other bolthead, will you?",
    ]
    results = index_by_id(
        score_toxicity(make_documents_df(spark, abusive + harmless), model)
    )
    assert [results[doc_id]["toxicity_score"] >= 0.7 for doc_id in range(6)] == [
        1,
        1,
        1,
        0,
        0,
        0,
    ]
    hits = values(results[1]["toxic_hits"], "position", "word", "term", "edits")
    assert hits == [(1, "n1twit", "nitwit", 1), (3, "dolthed", "dolthead", 1)]


def test_context_does_not_leak_across_documents(spark, model):
    docs = make_documents_df(
        spark, ['they said "', "nitwit", '" you', "plain", "nitwit"]
    ).coalesce(1)
    results = index_by_id(score_toxicity(docs, model))
    assert results[1]["toxic_hits"] == results[4]["toxic_hits"]


def test_scores_edge_case_rows_without_truncation(spark, model):
    rows = [
        *EDGE_CASE_TEXTS,
        (10, "plain " * 900_000 + "nitwit"),
        (None, "nitwit"),
        (None, "nitwit"),
    ]
    docs = make_documents_df(spark, rows).withColumn("toxic_hits", lit("old"))
    scored_table = score_toxicity(docs, model).toArrow()
    first, second, *clean_scores, _ = [
        row[1] for row in values(scored_table, "doc_id", "toxicity_score")
    ]
    assert first == second and len(set(clean_scores)) == 1 and clean_scores[0] < 0.1
    assert index_by_id(scored_table)[10]["toxic_hits"][0]["position"] == 900_000


def test_flags_known_terms_without_training_examples(spark):
    docs = make_documents_df(spark, ["you nitwitt", "hello"])
    untrained_model = fit_toxicity_model(
        docs, table(spark, "labels", []), known_terms=["Nitwit"]
    )
    assert values(
        score_toxicity(docs, untrained_model).filter("toxicity_score > 0.7"), "doc_id"
    ) == [0]


def test_per_class_recall_on_held_out_documents(spark, large_sample_dir):
    results = index_by_id(toxicity_scores(spark, large_sample_dir))
    labels = read_rows(large_sample_dir, "labels")
    held_out = [row for row in labels if results[row["doc_id"]]["held_out"]]
    for label, min_recall in ((0, 0.99), (1, 0.85)):
        predicted = [
            results[row["doc_id"]]["predicted"]
            for row in held_out
            if row["toxic"] == label
        ]
        assert predicted.count(label) >= min_recall * len(predicted) > 0
