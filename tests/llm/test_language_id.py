import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, xxhash64

from airledger.llm.arrays import from_binary_array
from airledger.llm.examples import prefilter_sample_candidates
from airledger.llm.language_id import (
    SEGMENT_BYTES,
    build_automaton,
    count_phrases,
    fit_language_identifier,
    identify_language,
)
from airledger.llm.queries import predicted_languages
from tests.compare import values
from tests.llm.corpus import (
    index_by_id,
    make_documents_df,
    generate_text,
    read_rows,
    table,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta ti".split(),
    "bb": "ok ot ik it ak".split(),
    "cc": list("山川日月水"),
}


def count_phrases_naive(text, sample):
    count = 0
    for start in range(0, len(text), SEGMENT_BYTES):
        remaining = text[start : start + SEGMENT_BYTES]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in sample:
                length += 1
            remaining, count = remaining[length:], count + 1
    return count


@settings(deadline=None, database=None, max_examples=50)
@given(st.text("abc", max_size=60), st.lists(st.text("abcd", max_size=40), min_size=1))
def test_automaton_phrase_counts_match_naive_substring_search(sample, texts):
    texts = [*texts, texts[0] * 30, sample * 9]
    actual = count_phrases(
        *from_binary_array(pa.array(texts)), [build_automaton(sample.encode())]
    )
    assert actual[:, 0].tolist() == [
        count_phrases_naive(text, sample) for text in texts
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    results = index_by_id(predicted_languages(spark, sample_dir))
    held_out = [
        row
        for row in read_rows(sample_dir, "documents")
        if results[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [results[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.98
    )


def test_prefilter_is_bounded_and_keeps_lowest_hashes_per_language(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "IF(id < 7, 'rare', 'common') AS lang"
    )
    hashed_df = docs.withColumn("lot", xxhash64("doc_id"))
    candidates = values(
        prefilter_sample_candidates(hashed_df, 50, col("lang")), "lang", "lot"
    )
    all_rows = values(hashed_df, "lang", "lot")
    assert candidates[:50] == all_rows[:50] and candidates[-7:] == all_rows[-7:]
    assert len(candidates) < 150


def test_handles_edge_case_rows_in_training_and_prediction(spark):
    examples = [
        (1, generate_text(0, 400, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ] * 2
    examples += [(None, generate_text(0, 50), None), (2, None, "dd"), (3, "123", "ee")]
    automata = fit_language_identifier(table(spark, "documents", examples))
    assert list(automata) == list(SYLLABLES)

    mostly_bb = (
        generate_text(1, 2_000, SYLLABLES["aa"])
        + " "
        + generate_text(1, 400_000, SYLLABLES["bb"])
    )
    rows = [
        None,
        "",
        "12 + 3 😀",
        mostly_bb,
        "山川水",
        (None, "KATIKU!"),
        (None, "KATIKU!"),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {"lang": lit("cc"), "lang_pred": lit(1)}
    )
    actual = values(
        identify_language(docs, automata), "doc_id", "lang_pred", "lang_score"
    )
    assert [row[1] for row in actual] == ["aa", "aa", "und", "und", "und", "bb", "cc"]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in actual
    )


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    docs = make_documents_df(spark, ["abc"])
    automaton = build_automaton(b"abc")
    tied_df = identify_language(docs, {"yy": automaton, "xx": automaton})
    assert values(tied_df, "lang_pred", "lang_score") == [("xx", 0.5)]
    assert values(identify_language(docs, {}), "lang_pred", "lang_score") == [
        ("und", 0)
    ]
