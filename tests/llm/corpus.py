"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from airledger.llm import sql
from tests.compare import collect_records

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "no break\x00 É 😀 中文",
    " padded \n\n text ",
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu an el is or um".split()
_LOWER_ASCII = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_TABLE_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "pages": pa.schema({"page_id": "int64", "url": "str", "html": "str"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "str"}),
}


def words(seed, num_words, syllables=_SYLLABLES):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words, syllables=_SYLLABLES):
    return " ".join(words(seed, num_words, syllables))


def tokenize_lowercase(text):
    return WORD_PATTERN.findall((text or "").translate(_LOWER_ASCII))


def make_documents_df(spark, texts):
    """Build a documents DataFrame from (ID, text) pairs or plain texts, which get IDs from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return table(spark, "documents", rows).select("doc_id", "text")


def table(spark, table_name, rows):
    return spark.createDataFrame(_make_arrow_table(table_name, rows))


def index_by_id(rows, key="doc_id"):
    return {row[key]: row for row in collect_records(rows)}


def write_corpus(data_dir, **tables):
    """Write all input tables. Rows are tuples, and omitted trailing values are null."""
    for table_name in _TABLE_SCHEMAS:
        pq.write_table(
            _make_arrow_table(table_name, tables.get(table_name, [])),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, query_name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql.get_query(query_name)).to_arrow_table()


def _make_arrow_table(table_name, rows):
    schema = _TABLE_SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
