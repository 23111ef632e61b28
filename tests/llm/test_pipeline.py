import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from airledger.llm import queries
from tests.compare import values
from tests.llm.corpus import generate_text, table, write_corpus

JOBS = [
    queries.quality_scores,
    queries.predicted_languages,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.packed_pieces,
    queries.page_texts,
    queries.benchmark_contamination,
    queries.repetition_verdicts,
    queries.likelihood_scores,
    queries.near_duplicate_groups,
    corpus_pipeline.run,
]


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = generate_text(0, 300)
    passage = generate_text(1, 60)
    benchmark_text = generate_text(2, 20)
    unique_text = generate_text(3, 80)
    texts = [
        original,
        "spam and eggs " * 30,
        original + " with an afterthought",
        f"{generate_text(4, 100)} ({passage})",
        f"{unique_text} [{passage}]",
        f"{generate_text(5, 100)} {benchmark_text}",
        None,
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=enumerate(texts), benchmark=[(0, benchmark_text)]
    )
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    expected = [
        (doc_id, np.array([*tokenizer.encode(text).ids, 1], "<u4").tobytes())
        for doc_id, text in [(0, original), (3, texts[3]), (4, f"{unique_text} []")]
    ]
    assert values(corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids") == expected


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_rules", [0, 3, 4, 5]),
        ("ngram_jaccard_join", [0, 1, 2, 3, 5]),
        ("suffix_array_dedup", [0, 1, 2, 3, 5]),
        ("benchmark_decontamination", [0, 1, 2, 3, 4, 5]),
    ],
)
def test_stages_preserve_schema_and_values_of_retained_edge_case_rows(
    spark, tmp_path, name, staying
):
    duplicate_row = (3, generate_text(1, 40), "en", "web", 7)
    rows = [
        (None, generate_text(0, 40), None, None, None),
        (1, None, "en", None, None),
        (2, "", None, "web", 0),
        duplicate_row,
        duplicate_row,
        (4, generate_text(2, 100_000), "en", "web", -1),
    ]
    conflicting_columns = [
        "row",
        "kept",
        "n_words",
        "shard",
        "n_bytes",
        "seed",
        "own",
        "found",
    ]
    docs = table(spark, "documents", rows).withColumns(
        {column: lit("mine") for column in conflicting_columns}
    )
    corpus_dir = write_corpus(
        tmp_path, benchmark=[(0, generate_text(9, 20)), (None, None)]
    )

    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    assert result_df.dtypes == docs.dtypes
    expected = [(*rows[i], *["mine"] * len(conflicting_columns)) for i in staying]
    assert values(result_df, *docs.columns) == expected


def test_updates_n_chars_after_passage_removal(spark, tmp_path):
    passage = generate_text(0, 40)
    docs = table(
        spark,
        "documents",
        [(0, passage, "en", "a", 1), (1, f"é{passage}!", "en", "b", 1)],
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    assert values(deduplicated_df, "doc_id", "text", "n_chars") == [
        (0, passage, 1),
        (1, "é!", 2),
    ]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
