"""Near-duplicate detection using an exact Jaccard similarity join on word n-grams (shingles).

1. Prefix filtering: count all n-grams and order them globally, rarest first. Similar sets must
   share a prefix n-gram, so documents whose prefix n-grams are all unique to them are pruned.
2. Exact deduplication: link identical sets directly and keep one representative.
3. Blocking: assign sets that share a prefix n-gram to the block of the first such set. Near
   duplicates share hundreds of n-grams, but each set still lands in only a few blocks.
4. Self-join each block using a trie. Large blocks are split into bounded slices in two different
   ways, so links propagate through a large cluster without an all-pairs comparison.
5. Compare sets still outside a large block's main component with every slice of the block. This
   finds all remaining links between components, at a cost quadratic only in those remaining sets.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from airledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    count_pairs,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    mix64,
)
from airledger.llm.components import label_components
from airledger.llm.set_trie import SetTrie
from airledger.llm.shards import Shards, quoted_columns, get_shard_id
from airledger.llm.texts import Columns, split_words
from airledger.operators.graph import relabel
from airledger.operators.joins import skew_aware_join
from airledger.session import Materializer, materialize, scratch

# Fixed overhead added to each set's n-gram count, to cap the number of small sets per slice.
_SET_WEIGHT = 128
_HASH_BITS = 58
_SET_SCHEMA = "node long, doc_id long, n_shingles long, digest binary, prefix array<long>, path binary"


class _Shingles(NamedTuple):
    """Flattened hashes of each document's distinct n-grams, with per-document set sizes."""

    keys: np.ndarray
    sizes: np.ndarray


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = 2**23,
    slice_shingles: int = 2**18,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Text is ASCII-lowercased and split on ASCII whitespace. Each document becomes a set of n-grams
    of ``shingle_words`` words; a shorter document yields a single shingle. Shingles are compared
    by 58-bit hash. Two documents are linked if their Jaccard similarity is at least ``threshold``,
    and ``component_id`` is the smallest ``doc_id`` in the connected component.

    Texts are never truncated. Null texts and texts without words have an empty set and no links.
    Rows with null or duplicate ids are processed normally, and ``component_id`` is null only if all
    ids in the component are null. Empty input gives empty output, and other columns are ignored.
    ``shard_bytes`` and ``slice_shingles`` limit per-task memory and do not affect the result.
    """
    shards = Shards(docs, shard_bytes)
    with scratch(docs.sparkSession) as store:
        groups = _assign_duplicate_groups(
            shards, shingle_words, threshold, slice_shingles, store
        )
        return materialize(groups.select("doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = 2**23,
    slice_shingles: int = 2**18,
) -> DataFrame:
    """Deduplicate to one row per ``group_near_duplicates`` group, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with ties broken by the smallest text.
    Rows without words belong to no group and are always kept.
    """
    passthrough_cols = quoted_columns(docs.drop("text"))
    shards = Shards(
        docs,
        shard_bytes,
        carry=[*passthrough_cols, col("text").isNotNull().alias("text")],
    )
    with scratch(docs.sparkSession) as store:
        groups = _assign_duplicate_groups(
            shards, shingle_words, threshold, slice_shingles, store
        )
        duplicates = materialize(
            groups.filter("node != first_node").selectExpr(
                "int(shiftright(node, 32)) AS shard", "node & 4294967295 AS place"
            )
        )

    def drop_duplicate_rows(shard: pa.Table, shard_duplicates: pa.Table) -> Columns:
        return shard.take(
            np.delete(np.arange(len(shard)), shard_duplicates["place"].to_numpy())
        )

    deduplicated = shards.apply_with(
        duplicates, drop_duplicate_rows, shards.rows.drop("shard").schema
    )
    original_row = col("carried").withField(
        "text", when(col("carried.text"), col("text"))
    )
    return (
        deduplicated.select(original_row.alias("row"))
        .select("row.*")
        .select(quoted_columns(docs))
    )


def _assign_duplicate_groups(
    shards: Shards,
    shingle_words: int,
    threshold: float,
    slice_shingles: int,
    store: Materializer,
) -> DataFrame:
    """Return each row's ``node`` (packed shard id and row index) and its group's first id and node."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = store(
        shards.apply_with_counts(
            partial(_find_shingles, width=shingle_words),
            partial(_build_ordered_sets, ratio=ratio),
            _SET_SCHEMA,
        )
    )
    candidates = shingle_sets.filter("digest IS NOT NULL")
    representatives = candidates.groupBy("digest").agg(F.min("node").alias("other"))
    exact_matches = store(
        skew_aware_join(candidates, representatives, ["digest"]).selectExpr(
            "node AS one",
            "other",
            f"n_shingles + {_SET_WEIGHT} AS weight",
            "if(node = other, prefix, NULL) AS prefix",
        )
    )
    members = store(_assign_blocks(exact_matches, slice_shingles, store))

    edges = _join_tiles(_build_intra_block_tiles(members), shingle_sets, ratio).union(
        exact_matches.select("one", "other")
    )
    labels = label_components(edges, store)
    large_block_members = members.filter("n_slices > 1").withColumn(
        "label", col("node")
    )
    if not large_block_members.isEmpty():
        tiles = _build_minority_label_tiles(
            store(relabel(large_block_members, "label", labels)), slice_shingles, store
        )
        merged_labels = label_components(_join_tiles(tiles, shingle_sets, ratio), store)
        new_labels = merged_labels.join(labels, "node", "anti")
        labels = store(
            relabel(labels, "component", merged_labels).unionByName(new_labels)
        )

    nodes = shingle_sets.select("node", "doc_id", "n_shingles")
    labelled_nodes = nodes.select("node", "doc_id").join(labels, "node")
    canonical_docs = labelled_nodes.groupBy("component").agg(
        expr("min(struct(doc_id IS NULL AS unnamed, doc_id, node)) AS first")
    )
    return nodes.join(
        skew_aware_join(labels, canonical_docs, ["component"]), "node", "left"
    ).selectExpr(
        *nodes.columns,
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(first.node, node) AS first_node",
    )


def _find_shingles(shard: pa.Table, width: int) -> _Shingles:
    words = split_words(pc.ascii_lower(shard["text"].combine_chunks()))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    # Zero-pad each text so that a short text still yields one full-width shingle.
    doc_offsets = lengths_to_offsets(words.lengths + width)
    padded = np.zeros(doc_offsets[-1] + width, dtype=np.uint64)
    padded[ranges(doc_offsets[:-1], words.lengths)] = word_hashes[words.ids]
    shingles = np.zeros(doc_offsets[-1], dtype=np.uint64)
    for offset in range(width):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += padded[offset:][: len(shingles)]

    shingle_counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    keys, shingle_ids = np.unique(
        shingles[ranges(doc_offsets[:-1], shingle_counts)], return_inverse=True
    )
    row_indices, shingle_ids, _ = count_pairs(
        lengths_to_row_indices(shingle_counts), shingle_ids
    )
    return _Shingles(
        mix64(keys)[shingle_ids], np.bincount(row_indices, minlength=len(shard))
    )


def _build_ordered_sets(
    shard: pa.Table, shingles: _Shingles, totals: np.ndarray, ratio: Fraction
) -> Columns:
    """Encode each candidate set as its shared n-grams in global frequency order.

    Each token packs the n-gram's log2 count above its hash, so sorting tokens gives the global
    order. For identical sets within a shard, only the first occurrence stores its tokens.
    """
    offsets = lengths_to_offsets(shingles.sizes)
    n_singletons = np.diff(lengths_to_offsets(totals == 1)[offsets])
    min_overlaps = -(-shingles.sizes * ratio.numerator // ratio.denominator)
    prefix_lengths = (shingles.sizes - min_overlaps + 1 - n_singletons) * (
        shingles.sizes > 0
    )

    digests, seen = [None] * len(shard), set()
    paths = [np.zeros(0, dtype=np.int64)] * len(shard)
    for row in np.flatnonzero(prefix_lengths > 0):
        row_slice = slice(offsets[row], offsets[row + 1])
        frequency_bits = np.log2(totals[row_slice]).astype(np.int64) << _HASH_BITS
        tokens = np.sort(
            frequency_bits
            | (shingles.keys[row_slice] >> 64 - _HASH_BITS).astype(np.int64)
        )
        digests[row] = digest = xxhash.xxh3_128_digest(tokens)
        if digest not in seen:
            seen.add(digest)
            paths[row] = tokens[n_singletons[row] :]
    prefixes = [path[:length] for path, length in zip(paths, prefix_lengths)]
    return {
        "node": get_shard_id(shard) << 32 | np.arange(len(shard)),
        "doc_id": shard["doc_id"],
        "n_shingles": shingles.sizes,
        "digest": pa.array(digests, pa.binary()),
        "prefix": to_list_array(
            np.concatenate(prefixes), np.array([len(prefix) for prefix in prefixes])
        ),
        "path": to_binary_array(
            np.concatenate(paths), np.array([len(path) for path in paths])
        ),
    }


def _assign_blocks(
    exact_matches: DataFrame, slice_shingles: int, store: Materializer
) -> DataFrame:
    """Assign distinct sets to blocks, returning ``block``, ``node``, ``weight`` and ``n_slices``."""
    postings = exact_matches.selectExpr(
        "one AS node", "weight", "explode(prefix) AS token"
    )
    token_blocks = (
        postings.groupBy("token")
        .agg(F.min("node").alias("block"), count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    block_postings = skew_aware_join(postings, token_blocks, ["token"])
    members = store(block_postings.select("block", "node", "weight").distinct())
    slice_counts = members.groupBy("block").agg(
        _required_slice_count(slice_shingles).alias("n_slices")
    )
    return skew_aware_join(members, slice_counts, ["block"])


def _required_slice_count(slice_shingles: int) -> Column:
    return expr(f"int(least(ceil(sum(weight) / {slice_shingles}), ceil(count(*) / 2)))")


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build self-join tiles by hashing each set into up to two slices of its block."""
    slice_ids_expr = (
        "transform(array(0, 1), turn -> pmod(xxhash64(node, block, turn), n_slices))"
    )
    return members.selectExpr(
        "block",
        f"explode(array_distinct({slice_ids_expr})) AS tile",
        "node",
        "node AS label",
        "true AS stored",
        "true AS probing",
    )


def _build_minority_label_tiles(
    members: DataFrame, slice_shingles: int, store: Materializer
) -> DataFrame:
    """Build tiles that compare sets outside a block's most frequent ``label`` with the whole block."""
    dominant_labels = (
        members.groupBy("block", "label")
        .count()
        .groupBy("block")
        .agg(expr("max(struct(count, label)).label AS main"))
    )
    minority_members = store(
        skew_aware_join(members, dominant_labels, ["block"]).filter("label != main")
    )
    partition_counts = minority_members.groupBy("block").agg(
        _required_slice_count(slice_shingles).alias("n_parts")
    )

    def replicate_to_tiles(
        df: DataFrame, replica_count_col: str, tile_expr: str, stored: bool
    ) -> DataFrame:
        return (
            skew_aware_join(df, partition_counts, ["block"])
            .selectExpr("*", f"explode(sequence(0L, {replica_count_col} - 1)) AS turn")
            .selectExpr("block", f"{tile_expr} AS tile", "node", "label")
            .withColumns({"stored": lit(stored), "probing": lit(not stored)})
        )

    slice_expr = "pmod(xxhash64(node), n_slices)"
    partition_expr = "pmod(xxhash64(node), n_parts)"
    build_side = replicate_to_tiles(
        members, "n_parts", f"turn * n_slices + {slice_expr}", stored=True
    )
    probe_side = replicate_to_tiles(
        minority_members,
        "n_slices",
        f"{partition_expr} * n_slices + turn",
        stored=False,
    )
    return build_side.union(probe_side)


def _join_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Join each tile and return edges from each label to the smallest label connected to it."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tokens, lengths = from_binary_array(tile["path"], np.int64)
        build_rows, probe_rows = (
            np.flatnonzero(tile[flag_col].to_numpy())
            for flag_col in ("stored", "probing")
        )
        unique_labels, old_ids = np.unique(
            tile["label"].to_numpy(), return_inverse=True
        )
        new_ids = old_ids.copy()
        if len(build_rows):
            paths = np.split(tokens, lengths_to_offsets(lengths)[1:-1])
            SetTrie(paths, tile["n_shingles"].to_numpy(), build_rows).link(
                probe_rows, new_ids, ratio
            )
        src_ids, dst_ids, _ = count_pairs(
            old_ids[new_ids != old_ids], new_ids[new_ids != old_ids]
        )
        return pa.table(
            {"one": unique_labels[src_ids], "other": unique_labels[dst_ids]}
        )

    # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = shingle_sets.filter("length(path) > 0").select("node", "n_shingles", "path")
    return (
        tiles.join(paths, "node")
        .repartition(n_partitions, "block", "tile")
        .groupBy("block", "tile")
        .applyInArrow(join_tile, "one long, other long")
    )
