"""Sample labelled documents for classifier training."""

from collections import Counter
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, create_map, length, lit, xxhash64

from airledger.llm.texts import sanitize_text


def prefilter_sample_candidates(
    df: DataFrame, sample_size: int, group: Column
) -> DataFrame:
    """Return a small superset of each group's ``sample_size`` rows with the lowest ``doc_id`` hash.

    A limit alone would send that many rows from every partition to a single task. Instead, a
    histogram of hash bit lengths gives one threshold per group. Assumes there are few groups.
    """
    n_bits = length(F.bin(xxhash64("doc_id").bitwiseXOR(-(2**63))))
    thresholds, selected_counts = {}, Counter()
    for group_key, bits, n_rows in sorted(df.groupBy(group, n_bits).count().collect()):
        if selected_counts[group_key] < sample_size:
            thresholds[group_key] = bits
            selected_counts[group_key] += n_rows
    if not thresholds:
        return df.limit(0)
    return df.filter(n_bits <= create_map(*map(lit, chain(*thresholds.items())))[group])


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by ID hash, with their ``text`` and binary ``label``.

    Null labels, null IDs and labels without a matching document are ignored. Nonzero labels become
    1. Duplicate IDs are deduplicated by taking the maximum label and the maximum text. Sampling
    uses only the IDs, so at most ``max_rows`` IDs and their labels are broadcast.
    """
    labelled = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("boolean").cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    candidates = prefilter_sample_candidates(labelled, max_rows, group=lit(label_col))
    sampled = candidates.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text()).alias("text"))
    )
