from pyspark.sql.functions import lit

from airledger.llm.queries import repetition_verdicts
from airledger.llm.repetition import check_repetition
from tests.compare import assert_same_rows, collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    generate_text,
    run_sql,
    write_corpus,
)


def make_numbered_words(count, prefix="w"):
    return " ".join(f"{prefix}{i:03}" for i in range(count))


def test_verdicts_match_reference_sql_on_sample_corpus(spark, sample_dir):
    expected = run_sql(sample_dir, "repetition_verdicts")
    assert_same_rows(repetition_verdicts(spark, sample_dir), expected)


def test_verdicts_match_reference_sql_on_edge_case_texts(spark, tmp_path):
    texts = [
        "a " * 5,
        "a " * 6,
        "a " * 6,
        "x\nx\nx \n\n \n \n<b>#",
        "A b c d e a b c d e",
    ]
    texts += [generate_text(seed, 60, ["a"]) for seed in range(20)] + EDGE_CASE_TEXTS
    corpus_dir = write_corpus(tmp_path, documents=enumerate(texts))
    assert_same_rows(
        repetition_verdicts(spark, corpus_dir),
        run_sql(corpus_dir, "repetition_verdicts"),
    )


def test_reports_repeat_spans_and_enforces_each_threshold(spark):
    phrase = make_numbered_words(5, "r")
    long_words = make_numbered_words(5, "r" * 30)
    long_passage = make_numbered_words(201, "e")
    texts = [
        f"{phrase} {make_numbered_words(40)} {phrase}",
        f"{phrase} {make_numbered_words(39)} {phrase}",
        f"{long_words} {make_numbered_words(60)} {long_words}",
        f"{long_passage} {make_numbered_words(3000)} {long_passage}",
        make_numbered_words(10),
        make_numbered_words(9),
    ]
    results = index_by_id(check_repetition(make_documents_df(spark, texts)))
    assert results[0]["repeat_spans"] == [
        {"start": 0, "end": 5},
        {"start": 45, "end": 50},
    ]
    assert values(
        results.values(), "doc_id", "longest_repeat", "base_failed", "kept"
    ) == [
        (0, 5, False, True),
        (1, 5, True, False),
        (2, 5, False, False),
        (3, 201, False, False),
        (4, 0, False, True),
        (5, 0, True, False),
    ]


def test_very_long_text_is_not_truncated(spark):
    text = f"{make_numbered_words(300_000)} {make_numbered_words(7)}"
    result_df = check_repetition(make_documents_df(spark, [text]))
    assert values(result_df, "n_words", "n_repeat_words", "kept") == [
        (300_007, 14, True)
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = make_documents_df(spark, [(None, make_numbered_words(12))] * 2)
    docs = docs.withColumns(
        {"kept": lit("old"), "N_WORDS": lit(-1), "col": lit("mine")}
    )
    first, second = collect_records(check_repetition(docs))
    assert first == second
    assert (first["n_words"], first["kept"], first["col"]) == (12, True, "mine")
