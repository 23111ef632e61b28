import numpy as np
from pyspark.sql.functions import lit

from airledger.llm.boosting import fit_boosted_trees, sigmoid
from airledger.llm.examples import sample_labelled_docs
from airledger.llm.quality_classifier import fit_quality_classifier, score_quality
from airledger.llm.queries import quality_scores
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    generate_text,
    read_rows,
    table,
)


def test_boosted_trees_learn_xor_and_predictions_match_naive_traversal():
    rows = np.random.default_rng(0).random((3_000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(int)
    model = fit_boosted_trees(
        rows[:2_000], labels[:2_000], n_trees=30, depth=3, learning_rate=0.3
    )
    probabilities = model.probabilities(rows[2_000:])
    assert np.mean((probabilities > 0.5) == labels[2_000:]) > 0.97

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    margins = [
        sum(traverse_tree(row, *tree) for tree in zip(*model[:3]))
        for row in rows[2_000:]
    ]
    assert np.allclose(probabilities, sigmoid(model.bias + np.array(margins)))


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    results = index_by_id(quality_scores(spark, sample_dir))
    held_out = [
        row
        for row in read_rows(sample_dir, "labels")
        if results[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        predicted = [
            results[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0


def test_scores_edge_case_rows_without_truncation(spark):
    # The low-quality examples are synthetic.
    high_quality = [generate_text(seed, 50) for seed in range(30)]
    low_quality = [text.replace(" ", "$$$ ") for text in high_quality]
    labels = table(
        spark, "labels", [(doc_id, int(doc_id < 30)) for doc_id in range(60)]
    )
    model = fit_quality_classifier(
        make_documents_df(spark, high_quality + low_quality), labels
    )

    noisy_text = generate_text(0, 1_000) + generate_text(1, 200_000).replace(
        " ", "$$$ "
    )
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (10, noisy_text),
            (None, high_quality[0]),
            (None, high_quality[0]),
        ],
    )
    scored_df = score_quality(docs.withColumn("quality_score", lit("old")), model)
    first, second, null_row, empty_row, *rest = values(
        scored_df, "doc_id", "quality_score"
    )
    assert first == second and first[1] > 0.9 and rest[-1][1] < 0.1
    assert null_row[1] == empty_row[1] and all(
        0 <= score <= 1 for _, score in [null_row, *rest]
    )


def test_score_defaults_to_one_half_without_training_examples(spark):
    docs = make_documents_df(spark, ["some text"])
    model = fit_quality_classifier(docs, table(spark, "labels", [(0, None)]))
    assert values(score_quality(docs, model), "quality_score") == [0.5]


def test_sample_is_bounded_and_deduplicated_by_id(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = table(
        spark, "labels", [(1, 0), (1, 1), (2, 0), (3, None), (4, 5), (None, 1), (9, 1)]
    )
    actual = values(
        sample_labelled_docs(docs, labels, "quality", 3), "doc_id", "label", "text"
    )
    assert actual == [(1, 1, "b"), (2, 0, ""), (4, 1, "d")]
    assert sample_labelled_docs(docs, labels, "quality", 2).count() == 2
