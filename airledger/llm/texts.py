"""Helpers for applying vectorised functions to a text column and splitting texts in batches."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.llm.arrays import (
    blocks,
    count_pairs,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
)

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | list]

# Per-row overhead added to the text size, so that blocks and shards of empty texts are bounded too.
ROW_BYTES = 128


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened and encoded as indices into a per-batch vocabulary."""

    ids: np.ndarray
    vocabulary: pa.StringArray
    lengths: np.ndarray


def sanitize_text(name: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def table_builder(schema: str | StructType) -> Callable[[Columns], pa.Table]:
    """Return a function that converts named arrays to an Arrow table with the given Spark schema."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.table(
        {name: columns[name] for name in arrow_schema.names}
    ).cast(arrow_schema)


def iter_text_blocks(texts: pa.Array, block_bytes: int = 2**20) -> Iterator[pa.Array]:
    """Yield whole texts in blocks of roughly ``block_bytes`` to bound memory use."""
    row_sizes = pc.binary_length(texts).to_numpy() + ROW_BYTES
    return (texts[block] for block in blocks(row_sizes, block_bytes))


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int = 2**20,
) -> DataFrame:
    """Add columns computed from blocks of texts, replacing any existing columns of the same name.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    output_schema = StructType.fromDDL(schema)
    build_table = table_builder(output_schema)

    @arrow_udf(output_schema)
    def compute_udf(texts: pa.Array) -> pa.Array:
        tables = [
            build_table(compute(block))
            for block in iter_text_blocks(texts, block_bytes)
        ]
        return pa.concat_tables(tables).to_struct_array().combine_chunks()

    # The generator blocks predicate pushdown, which would make Spark evaluate the UDF again.
    return docs.drop(*output_schema.names).select(
        "*", inline(array(compute_udf(sanitize_text())))
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return _dictionary_encode(word_lists)


def split_lines(texts: pa.Array) -> TokenizedTexts:
    """Split each text into non-blank lines, keeping each line verbatim as one token."""
    lines = _dictionary_encode(pc.split_pattern(texts, "\n"))
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )[lines.ids]
    lengths = np.bincount(
        lengths_to_row_indices(lines.lengths)[is_nonblank], minlength=len(texts)
    )
    return TokenizedTexts(lines.ids[is_nonblank], lines.vocabulary, lengths)


def count_distinct(words: TokenizedTexts) -> np.ndarray:
    """Count the distinct words in each text."""
    doc_indices, _, _ = count_pairs(lengths_to_row_indices(words.lengths), words.ids)
    return np.bincount(doc_indices, minlength=len(words.lengths))


def byte_histograms(texts: pa.Array) -> np.ndarray:
    """Count the occurrences of all 256 byte values in each text."""
    data, lengths = from_binary_array(texts)
    rows = np.split(data, lengths_to_offsets(lengths)[1:-1])
    return np.array([np.bincount(row, minlength=256) for row in rows])


def _dictionary_encode(token_lists: pa.ListArray) -> TokenizedTexts:
    encoded = token_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(token_lists).fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, lengths)
