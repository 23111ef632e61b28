"""Quality filters that reject short or repetitive documents."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airledger.llm.arrays import (
    to_span_list_array,
    merge_spans,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from airledger.llm.suffix_array import build_lcp_array, suffix_array
from airledger.llm.texts import (
    Columns,
    TokenizedTexts,
    byte_histograms,
    count_distinct,
    split_lines,
    split_words,
    with_text_columns,
)

_SYMBOLS = list(b"#*$%&|<>")
_WHITE_SPACE = list(b" \t\n\v\f\r")
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    repeat_chars long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


def check_repetition(
    docs: DataFrame,
    *,
    min_words: int = 10,
    repeat_length: int = 5,
    max_repeat_percent: int = 20,
    max_covered_fraction: float = 0.25,
    max_longest_repeat: int = 200,
) -> DataFrame:
    """Compute repetition metrics for each ``text`` and check them against the thresholds.

    Words are split on ASCII whitespace and compared exactly. A repeat is a run of at least
    ``repeat_length`` words that occurs more than once in the same text, overlapping or not. Adds:

    - ``n_words``, ``word_chars`` (their code points), ``n_symbols`` (count of ``#*$%&|<>``) and
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line);
    - ``repeat_spans``, the union of all repeat occurrences as half-open word ranges, their total
      ``n_repeat_words`` and ``repeat_chars``, and ``longest_repeat`` (in words);
    - ``base_failed``: the text has fewer than ``min_words`` words, or repeats cover more than
      ``max_repeat_percent`` of them;
    - ``kept``: ``base_failed`` is false, repeats cover at most ``max_covered_fraction`` of the
      characters, and none exceeds ``max_longest_repeat`` words. Values equal to a threshold pass.

    Rows are evaluated independently on their full text, without a shuffle, so duplicate rows get
    the same result and empty input yields empty output. A null text has no words and fails. Other
    columns pass through, including nulls, unless an output column of the same name overwrites them.
    """
    metrics_df = with_text_columns(
        docs,
        partial(_compute_repetition_metrics, repeat_length=repeat_length),
        _METRICS_SCHEMA,
    )
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    coverage_ok = col("repeat_chars") <= max_covered_fraction * col("word_chars")
    passed = ~failed & coverage_ok & (col("longest_repeat") <= max_longest_repeat)
    return metrics_df.withColumns({"base_failed": failed, "kept": passed})


def find_maximal_repeats(
    words: TokenizedTexts, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeat occurrences not contained in a longer one.

    Suffixes that begin with a repeat form an interval of the suffix array, and the minimum longest
    common prefix (LCP) in it gives the repeat's right extent. A suffix's innermost interval is the
    one it shares with the neighbour that has the larger LCP. Its repeat is left-maximal unless the
    suffix one word earlier has a longer repeat.
    """
    # Give each text disjoint symbols and a unique sentinel, so repeats cannot cross texts.
    row_word_keys = lengths_to_row_indices(words.lengths) << 32 | words.ids
    unique_keys, symbols = np.unique(row_word_keys, return_inverse=True)
    sentinels = len(unique_keys) + np.arange(len(words.lengths))
    symbols = np.insert(symbols, np.cumsum(words.lengths), sentinels).astype(np.int32)

    suffix_order = suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_order)
    max_lcp = np.empty(len(symbols), dtype=np.int64)
    max_lcp[suffix_order] = np.maximum(lcp, np.roll(lcp, -1))
    max_lcp = max_lcp[symbols < len(unique_keys)]
    starts = np.flatnonzero((max_lcp >= min_length) & (max_lcp >= np.roll(max_lcp, 1)))
    return starts, max_lcp[starts]


def _compute_repetition_metrics(texts: pa.Array, repeat_length: int) -> Columns:
    words = split_words(texts)
    lines = split_lines(texts)
    histograms = byte_histograms(texts)
    row_indices = lengths_to_row_indices(words.lengths)
    row_offsets = lengths_to_offsets(words.lengths)
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    )

    starts, lengths = find_maximal_repeats(words, repeat_length)
    longest_repeat = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest_repeat, row_indices[starts], lengths)
    starts, ends = merge_spans(starts, starts + lengths, row_indices[starts])
    sum_by_row = partial(np.bincount, row_indices[starts], minlength=len(texts))
    row_starts = row_offsets[row_indices[starts]]
    return {
        "n_words": words.lengths,
        "word_chars": pc.utf8_length(texts).to_numpy()
        - histograms[:, _WHITE_SPACE].sum(axis=1),
        "n_symbols": histograms[:, _SYMBOLS].sum(axis=1),
        "n_dup_lines": lines.lengths - count_distinct(lines),
        "n_repeat_words": sum_by_row(ends - starts),
        "repeat_chars": sum_by_row(char_offsets[ends] - char_offsets[starts]),
        "longest_repeat": longest_repeat,
        "repeat_spans": to_span_list_array(
            starts - row_starts, ends - row_starts, sum_by_row()
        ),
    }
