import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit

from airledger.llm.queries import repeated_passages
from airledger.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_rows, collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    generate_text,
    read_rows,
)


def deduplicate_brute_force(rows, width):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(window)
        spans = re.finditer(b"\1+", removal_mask)
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed_spans": [
                {"start": span.start(), "end": span.end()} for span in spans
            ],
            "kept_bytes": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        }


def assert_matches_brute_force(spark, texts, width, shard_bytes):
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), min_bytes=width, shard_bytes=shard_bytes
    )
    assert index_by_id(result_df) == index_by_id(
        deduplicate_brute_force(enumerate(texts), width)
    )


def test_report_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept_bytes"]),
            "n_spans": len(row["removed_spans"]),
            "kept_sha256": hashlib.sha256(row["kept_bytes"]).hexdigest(),
        }
        for row in deduplicate_brute_force(rows, 100)
    ]
    assert_same_rows(repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize("width", [1, 7, 100, 450])
def test_deduplicates_spliced_and_periodic_texts_across_shards(spark, width):
    rng = random.Random(width)
    sources = [
        generate_text(0, 300),
        generate_text(1, 200).replace("a", "ä"),
        "ab" * 400,
        "\0" * 700,
        "xyz, " * 200,
    ]

    def sample_substring():
        return rng.choice(sources)[rng.randrange(300) :][: rng.randrange(600)]

    texts = [
        "".join(sample_substring() for _ in range(rng.randrange(4))) for _ in range(120)
    ]
    assert_matches_brute_force(spark, texts + EDGE_CASE_TEXTS, width, shard_bytes=8_000)


def test_deduplicates_high_frequency_passage_and_very_long_text(spark):
    passage = generate_text("passage", 25)
    long_text = generate_text("long", 100_000)
    texts = [
        f"{generate_text(seed, 3)} {passage} {generate_text(-seed, 3)}"
        for seed in range(4_500)
    ]
    assert_matches_brute_force(
        spark,
        [long_text, *texts, long_text[1_000:] + passage],
        100,
        shard_bytes=700_000,
    )


def test_matches_require_min_bytes_and_do_not_span_documents(spark):
    text = generate_text(0, 100)
    assert_matches_brute_force(
        spark,
        [text[:60], text[60:160], text[:120], text[60:159], text[60:160]],
        100,
        2**20,
    )


def test_keeps_one_copy_with_duplicate_rows_and_null_ids(spark):
    text = generate_text(0, 40)
    docs = make_documents_df(spark, [(None, text), (5, text), (5, text), (None, None)])
    actual = values(
        remove_repeated_passages(docs, shard_bytes=200), "doc_id", "kept_bytes"
    )
    assert actual == [(None, b""), (None, b""), (5, b""), (5, text.encode())]


def test_whole_characters_extends_removed_spans_to_utf8_boundaries(spark):
    # In UTF-8, ä and ö share their first byte, and é and ĩ share their last byte.
    docs = make_documents_df(spark, ["1é-shared-ä1", "2ĩ-shared-ö2"])
    deduplicated_df = remove_repeated_passages(docs, min_bytes=8, whole_characters=True)
    assert index_by_id(deduplicated_df)[1]["kept_bytes"] == b"22"


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    extra_columns = ["shard", "carried", "start", "a.b", "n_bytes"]
    docs = make_documents_df(spark, ["abc"]).withColumns(
        {name: lit("mine") for name in extra_columns}
    )
    output_fields = {
        "doc_id": 0,
        "n_bytes": 3,
        "removed_spans": [],
        "kept_bytes": b"abc",
    }
    assert collect_records(remove_repeated_passages(docs)) == [
        dict.fromkeys(extra_columns, "mine") | output_fields
    ]
