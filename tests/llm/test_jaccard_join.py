import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from airledger.llm.components import label_components
from airledger.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from airledger.llm.queries import near_duplicate_groups
from airledger.llm.set_trie import SetTrie
from airledger.session import scratch
from tests.compare import assert_same_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    tokenize_lowercase,
    generate_text,
    run_sql,
    words,
)


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def cluster_by_jaccard(sets, threshold):
    edges = [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])
    ]
    return label_connected_components(len(sets), edges)


def make_shingles(text, width):
    tokens = tokenize_lowercase(text)
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {tuple(tokens[start : start + width]) for start in starts}


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=15),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
)
def test_set_trie_clusters_match_brute_force(sets, threshold):
    paths = [np.array(sorted(items)) for items in sets]
    set_ids = np.arange(len(sets))
    labels = np.arange(len(sets))
    SetTrie(paths, np.array([len(items) for items in sets]), set_ids).link(
        set_ids, labels, threshold
    )
    assert labels.tolist() == cluster_by_jaccard(sets, threshold)


def test_groups_match_reference_sql_on_sample_corpus(spark, sample_dir):
    expected = run_sql(sample_dir, "near_duplicate_groups")
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_sparse_clusters_split_across_slices_match_brute_force(spark, width, percent):
    rng, texts = random.Random(width), []
    for cluster in range(3):
        versions = [words(cluster, 60 + 100 * cluster)]
        for _ in range(90):
            version = list(rng.choice(versions))
            for _ in range(rng.randrange(3 + 4 * cluster)):
                version[rng.randrange(len(version))] = f"edit{rng.randrange(50)}"
            versions.append(version[: len(version) - rng.randrange(3)])
        texts += [" ".join(version) for version in versions]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "a  B",
        "a b a",
    ]
    rng.shuffle(texts)

    result_df = group_near_duplicates(
        make_documents_df(spark, texts),
        shingle_words=width,
        threshold=percent / 100,
        shard_bytes=50_000,
        slice_shingles=2_000,
    )
    sets = [make_shingles(text, width) for text in texts]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        cluster_by_jaccard(sets, Fraction(percent, 100)),
    )
    assert values(result_df, "doc_id", "n_shingles", "component_id") == list(expected)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    tokens = [f"w{i}" for i in range(24)]
    long_text = generate_text(0, 150_000)
    texts = [" ".join(tokens), " ".join(tokens[:20]), " ".join(tokens[5:])]
    texts += [
        long_text,
        long_text + " end",
        long_text[:600_000] + generate_text(1, 50_000),
    ]
    result_df = group_near_duplicates(make_documents_df(spark, texts))
    assert [row[1] for row in values(result_df, "doc_id", "component_id")] == [
        0,
        0,
        2,
        3,
        3,
        5,
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = generate_text(0, 30)
    text_b = generate_text(1, 30)
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (9, text_a),
        (None, text_b),
        (None, text_b),
    ]
    extra_columns = ["node", "shard", "carried", "row", "component_id"]
    docs = make_documents_df(spark, [*rows, (1, None), (2, ""), (2, "")])
    docs = docs.withColumns({name: lit("mine") for name in extra_columns})

    deduplicated_df = drop_near_duplicates(docs, shard_bytes=500)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(None, text_b), (1, None), (2, ""), (2, ""), (7, text_a)]
    assert values(deduplicated_df, *docs.columns) == [
        (*row, *["mine"] * len(extra_columns)) for row in expected
    ]


def test_labels_chain_and_star_components_spanning_many_blocks(spark):
    edges = [(node, node + 1) for node in range(300) if node % 100] + [(0, 0)]
    edges += [(301, leaf) for leaf in range(302, 400)]
    random.Random(0).shuffle(edges)
    with scratch(spark) as store:
        edges_df = spark.createDataFrame(edges, "one long, other long")
        actual = dict(
            values(
                label_components(edges_df, store, links_at_once=50), "node", "component"
            )
        )
    assert all(actual[label] == label for label in actual.values())
    assert label_connected_components(
        400, actual.items()
    ) == label_connected_components(400, edges)
