import random
from itertools import combinations

import pytest
import regex
from pyspark.sql.functions import lit

from airledger.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    mark_contamination,
    seed_placements,
)
from airledger.llm.queries import benchmark_contamination
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    generate_text,
    read_rows,
    table,
    words,
)

COLUMNS = ("doc_id", "start", "end", "substitutions", "item_id")


def tokens(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def find_matches_brute_force(texts, items):
    windows = [
        (item_id, item_tokens[start : start + 13])
        for item_id, item_tokens in enumerate(map(tokens, items))
        for start in range(max(len(item_tokens) - 12, len(item_tokens) >= 1))
    ]
    best_matches = {}
    for doc_id, doc_tokens in enumerate(map(tokens, texts)):
        for item_id, window in windows:
            for start in range(len(doc_tokens) - len(window) + 1):
                span = (doc_id, start, start + len(window))
                match = (
                    sum(map(str.__ne__, doc_tokens[start : span[2]], window)),
                    item_id,
                )
                if match[0] <= len(window) * 2 // 13:
                    best_matches[span] = min(match, best_matches.get(span, match))
    return sorted(span + match for span, match in best_matches.items())


def test_overlaps_match_brute_force_with_multiple_seed_blocks(spark):
    rng = random.Random(0)
    items = [generate_text(f"item{size}", size) for size in (6, 7, 9, 13, 20, 30)]
    items += [items[-1], "la " * 15, *EDGE_CASE_TEXTS]
    texts = [*EDGE_CASE_TEXTS, *items]
    for seed in range(60):
        passage = rng.choice(items[:8]).split()[rng.choice([0, 0, 3]) :]
        passage = [
            "other" if rng.random() < 0.12 else word.title() + "," for word in passage
        ]
        prefix = words(seed, rng.choice([0, 1, 5, 500 + seed % 16]))
        texts.append(" ".join(prefix + passage + words(-seed, rng.randrange(3))))

    benchmark_df = table(spark, "benchmark", enumerate(items))
    overlaps_df = find_overlaps(
        make_documents_df(spark, texts), benchmark_df, max_broadcast_seeds=50
    )
    assert values(overlaps_df, *COLUMNS) == find_matches_brute_force(texts, items)


def test_matches_any_two_substitutions_but_not_three(spark):
    item = words("item", 13)
    patterns = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            "other" if position in pattern else word
            for position, word in enumerate(item)
        )
        for pattern in patterns
    ]
    overlaps_df = find_overlaps(
        make_documents_df(spark, texts),
        table(spark, "benchmark", [(0, " ".join(item))]),
    )
    assert values(overlaps_df, "doc_id") == list(range(78))


def test_substitution_limit_scales_down_for_short_items(spark):
    items = [
        [f"item{size}word{position}" for position in range(size)]
        for size in range(1, 13)
    ]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        for num_substitutions in range(3):
            for pattern in combinations(range(len(item)), num_substitutions):
                if num_substitutions <= (len(item) >= 7):
                    expected.append(
                        (len(texts), 0, len(item), num_substitutions, item_id)
                    )
                variant = (
                    "other" if position in pattern else word
                    for position, word in enumerate(item)
                )
                texts.append(" ".join(variant))
    benchmark_df = table(spark, "benchmark", enumerate(map(" ".join, items)))
    assert (
        values(find_overlaps(make_documents_df(spark, texts), benchmark_df), *COLUMNS)
        == expected
    )


def test_rejects_seed_masks_that_could_miss_matches():
    with pytest.raises(ValueError, match="would miss"):
        seed_placements(["111111"], window=13, max_substitutions=2)


def test_mark_and_drop_handle_edge_case_rows(spark):
    item = generate_text("item", 600)
    contaminated_text = (
        f"{generate_text(0, 100_000)} {item} and then some more words {item}"
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, contaminated_text),
            (2, None),
            (None, item),
            (4, item),
            (4, item),
            (5, "ok"),
        ],
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("contaminated", "seed", "n_words")}
    )
    overlaps_df = find_overlaps(docs_df, table(spark, "benchmark", [(None, item)]))

    marked = mark_contamination(docs_df, overlaps_df).toArrow()
    assert values(marked, "doc_id", "contaminated", "n_overlap_words", "n_words") == [
        (None, True, 600, "mine"),
        (1, True, 1200, "mine"),
        (2, False, 0, "mine"),
        (4, True, 600, "mine"),
        (4, True, 600, "mine"),
        (5, False, 0, "mine"),
    ]
    expected_spans = [
        {"start": 100_000, "end": 100_600},
        {"start": 100_605, "end": 101_205},
    ]
    assert index_by_id(marked)[1]["overlap_spans"] == expected_spans
    for broadcast_limit in (3, 2):
        clean_df = drop_contaminated(
            docs_df, overlaps_df, max_broadcast_ids=broadcast_limit
        )
        assert values(clean_df, "doc_id", "seed") == [(2, "mine"), (5, "mine")]


def test_empty_benchmark_produces_no_overlaps(spark):
    docs_df = make_documents_df(spark, [generate_text(0, 20)])
    assert find_overlaps(docs_df, table(spark, "benchmark", [])).isEmpty()


def test_detects_contamination_in_sample_corpus_without_python_udfs(spark, sample_dir):
    result_df = benchmark_contamination(spark, sample_dir)
    flagged_ids = set(values(result_df.where("contaminated"), "doc_id"))
    items = [tokens(row["text"]) for row in read_rows(sample_dir, "benchmark")]
    tokens_by_doc = {
        row["doc_id"]: tokens(row["text"]) for row in read_rows(sample_dir, "documents")
    }

    def find_docs_sharing_ngram(n):
        def get_ngrams(token_list):
            return set(zip(*(token_list[offset:] for offset in range(n))))

        benchmark_ngrams = set().union(*map(get_ngrams, items))
        return {
            doc_id
            for doc_id, doc_tokens in tokens_by_doc.items()
            if get_ngrams(doc_tokens) & benchmark_ngrams
        }

    assert (
        set() < find_docs_sharing_ngram(13) <= flagged_ids <= find_docs_sharing_ngram(5)
    )
    assert not regex.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )
