"""Exact substring deduplication with suffix arrays, keeping the first occurrence in the corpus.

A window is a substring of ``min_bytes`` bytes within one document. Duplicate windows are removed in
four passes, which together shuffle the corpus once:

1. Assign each window an anchor (minimizer): its short substring with the lowest hash. Equal windows
   have equal anchors, so windows whose anchor is unique in the corpus can be skipped.
2. Build suffix arrays over the remaining passages of each shard. Longest common prefixes identify
   the duplicates within an array, which also reduces a large duplicate group to one window per array.
3. Shuffle the remaining suffixes by anchor, as sorted slices of their array. Merge the slices of each
   anchor by binary search; a suffix found in an earlier slice is a duplicate. To limit skew, the
   windows of a frequent anchor are salted into several lanes by their own hash.
4. Send the duplicate spans back to their shards and remove them.

Hashes only determine which windows are compared. Equality is always checked on the bytes.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from airledger.llm.arrays import (
    to_binary_array,
    to_span_list_array,
    blocks,
    from_binary_array,
    merge_spans,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    find_runs,
    mix64,
    span_mask,
)
from airledger.llm.shards import Shards, quoted_columns, get_shard_id
from airledger.llm.suffix_array import build_lcp_array, suffix_array
from airledger.llm.texts import Columns

_HASH_BATCH_SIZE = 2**15
_SORT_BATCH_SIZE = 2**19
_MERGE_BATCH_SIZE = 2**15
_ANCHORS_PER_LANE = 2048
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 32

# A slice row lists the sorted ``suffixes`` of its ``passage``. Null suffixes mark a duplicate span.
_SLICE_SCHEMA = """
    anchor long, doc_id long, shard int, start long, end long, passage binary, suffixes binary
"""
_SPAN_SCHEMA = "shard int, start long, end long"
_RESULT_SCHEMA = "n_bytes long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor, located by byte offset in the shard."""

    keys: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    whole_characters: bool = False,
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``min_bytes`` substring that occurred earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one,
    even if the occurrences overlap. Matches use the original input and never cross documents.
    ``text`` is replaced by ``n_bytes`` (its UTF-8 length), ``removed_spans`` (maximal half-open byte
    ranges) and ``kept_bytes``. With ``whole_characters``, spans expand to character boundaries so
    that the remaining bytes are valid UTF-8.

    Null text is treated as empty, and texts are never truncated. Ties on id are ordered by text, so
    one copy of a duplicate row keeps its bytes. Null ids sort last. Empty input gives empty output.
    Other columns pass through unless an output column of the same name replaces them.
    ``shard_bytes`` bounds memory per task and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    shards = Shards(
        docs, shard_bytes, carry=quoted_columns(docs.drop("text", *result_schema.names))
    )
    slices = shards.apply_with_counts(
        partial(_find_anchors, width=min_bytes),
        partial(_sort_shard, width=min_bytes),
        _SLICE_SCHEMA,
    )
    bucketed = slices.selectExpr("*", f"int(pmod(anchor, {shards.count})) AS bucket")
    spans = shards.apply_by(
        bucketed, "bucket", partial(_merge_bucket, width=min_bytes), _SPAN_SCHEMA
    )
    deduplicated = shards.apply_with(
        spans,
        partial(_remove_spans, whole_characters=whole_characters),
        StructType([shards.rows.schema["carried"], *result_schema]),
    )
    return deduplicated.select("carried.*", *result_schema.names)


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes by repeatedly combining half-width hashes."""
    hashes, covered = data.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, covered, 2**64)) + hashes[step:]
        )
        covered += step
    return hashes * np.uint64(_HASH_BASE)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the first on ties."""
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.int32)


def _find_anchors(shard: pa.Table, width: int) -> _AnchorRuns:
    data, lengths = from_binary_array(shard["text"])
    doc_offsets = lengths_to_offsets(lengths)[:-1]
    is_window = span_mask(
        doc_offsets, doc_offsets + np.maximum(lengths - width + 1, 0), len(data)
    )
    # This also caps the windows per anchor run, so an offset within a run fits in one byte.
    n_candidates = min(width * 5 // 8 + 1, 256)
    runs = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for offset in range(0, len(data) - width + 1, _HASH_BATCH_SIZE):
        hashes = _rolling_hashes(
            data[offset:][: _HASH_BATCH_SIZE + width - 1], width - n_candidates + 1
        )
        anchors = _sliding_argmin(hashes, n_candidates)
        anchors[~is_window[offset:][: len(anchors)]] = -1
        starts, n_windows = find_runs(anchors)
        is_valid = anchors[starts] >= 0
        runs.append(
            (
                hashes[anchors[starts[is_valid]]],
                offset + starts[is_valid],
                n_windows[is_valid],
            )
        )
    keys, starts, n_windows = map(np.concatenate, zip(*runs))
    return _AnchorRuns(mix64(keys), starts, n_windows)


def _sort_shard(
    shard: pa.Table, stretches: _AnchorRuns, totals: np.ndarray, width: int
) -> Columns:
    """Return the duplicate spans within each of the shard's suffix arrays, and slices of the rest."""
    data, lengths = from_binary_array(shard["text"])
    keys, starts, n_windows = (values[totals > 1] for values in stretches)
    n_lanes = -(-totals[totals > 1] // _ANCHORS_PER_LANE)
    new_bytes = np.minimum(np.diff(starts, append=len(data)), n_windows + width - 1)
    parts = []
    for block in blocks(new_bytes, _SORT_BATCH_SIZE) or [slice(0)]:
        runs = _AnchorRuns(keys[block], starts[block], n_windows[block])
        distinct, duplicates = _sort_windows(data, runs, width)
        parts += [
            _build_slice_rows(data, runs, n_lanes[block], distinct, width),
            _build_span_rows(duplicates, width),
        ]
    rows = pa.concat_tables(parts)
    doc_indices = np.searchsorted(
        np.cumsum(lengths), rows["start"].to_numpy(), side="right"
    )
    return dict(zip(rows.column_names, rows.columns)) | {
        "doc_id": shard["doc_id"].take(doc_indices),
        "shard": np.full(len(rows), get_shard_id(shard)),
    }


def _sort_windows(
    data: np.ndarray, stretches: _AnchorRuns, width: int
) -> tuple[np.ndarray, ...]:
    """Return the offsets of first occurrences, sorted by content, and of duplicates, by position."""
    starts, ends = merge_spans(
        stretches.starts, stretches.starts + stretches.n_windows + width - 1
    )
    positions = ranges(starts, ends - starts)
    passages = data[positions]
    order = suffix_array(passages, width)
    group_ids = np.cumsum(build_lcp_array(passages, order, width) < width)

    run_starts = np.searchsorted(positions, stretches.starts)
    is_candidate = span_mask(
        run_starts, run_starts + stretches.n_windows, len(passages)
    )[order]
    windows = positions[order[is_candidate]]
    group_starts, group_sizes = find_runs(group_ids[is_candidate])
    first_occurrences = np.minimum.reduceat(windows, group_starts)
    return first_occurrences, np.sort(
        windows[windows != np.repeat(first_occurrences, group_sizes)]
    )


def _build_slice_rows(
    data: np.ndarray,
    stretches: _AnchorRuns,
    n_lanes: np.ndarray,
    windows: np.ndarray,
    width: int,
) -> pa.Table:
    """Partition sorted windows into one sorted slice per anchor run and lane."""
    run_indices = np.searchsorted(stretches.starts, windows, side="right") - 1
    skewed = np.flatnonzero(n_lanes[run_indices] > 1)
    hashes = np.zeros(len(skewed), dtype=np.uint64)
    for offset in range(width if len(skewed) else 0):
        hashes = (hashes + data[offset:][windows[skewed]]) * np.uint64(_HASH_BASE)
    slice_ids = run_indices << 32
    slice_ids[skewed] |= (hashes >> 32).astype(np.int64) % n_lanes[run_indices[skewed]]

    by_slice = np.argsort(slice_ids, kind="stable")
    slice_ids = slice_ids[by_slice]
    windows = windows[by_slice]
    slice_offsets, sizes = find_runs(slice_ids)
    starts = np.minimum.reduceat(windows, slice_offsets)
    ends = np.maximum.reduceat(windows, slice_offsets) + width
    keys = stretches.keys[slice_ids[slice_offsets] >> 32] + slice_ids[
        slice_offsets
    ].astype(np.uint32)
    passages = to_binary_array(data[ranges(starts, ends - starts)], ends - starts)
    suffixes = to_binary_array(
        (windows - np.repeat(starts, sizes)).astype(np.uint8), sizes
    )
    return _build_slice_table(keys, starts, ends, passages, suffixes)


def _build_span_rows(windows: np.ndarray, width: int) -> pa.Table:
    starts, ends = _merge_overlapping_windows(windows, width)
    nulls = pa.nulls(len(starts), pa.binary())
    return _build_slice_table(starts.astype(np.uint64), starts, ends, nulls, nulls)


def _build_slice_table(
    keys: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    passages: pa.Array,
    suffixes: pa.Array,
) -> pa.Table:
    columns = [mix64(keys).view(np.int64), starts, ends, passages, suffixes]
    return pa.table(columns, ["anchor", "start", "end", "passage", "suffixes"])


def _merge_overlapping_windows(
    windows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted windows only where they overlap, so that no span crosses documents."""
    starts, last_bytes = merge_spans(windows, windows + width - 1)
    return starts, last_bytes + 1


def _merge_bucket(rows: pa.Table, width: int) -> Columns:
    """Return the known duplicate spans, plus those matching an earlier slice of the same anchor."""
    known_spans = rows.filter(pc.is_null(rows["suffixes"]))
    sort_keys = [(name, "ascending") for name in ("anchor", "doc_id", "start")]
    slices = rows.filter(pc.is_valid(rows["suffixes"])).sort_by(sort_keys)
    anchor_starts, n_slices = find_runs(slices["anchor"].to_numpy())
    sizes = np.add.reduceat(
        pc.binary_length(slices["suffixes"]).to_numpy(), anchor_starts
    )
    duplicates = [
        _merge_slices(
            slices.slice(anchor_starts[block.start], n_slices[block].sum()), width
        )
        for block in blocks(sizes, _MERGE_BATCH_SIZE)
    ]
    starts, ends = _merge_overlapping_windows(
        np.sort(np.concatenate([np.zeros(0, np.int64), *duplicates])), width
    )
    spans = {
        "shard": starts >> _POSITION_BITS,
        "start": starts % 2**_POSITION_BITS,
        "end": ends % 2**_POSITION_BITS,
    }
    return {
        name: np.concatenate([known_spans[name].to_numpy(), spans[name]])
        for name in spans
    }


def _merge_slices(slices: pa.Table, width: int) -> np.ndarray:
    """Return the packed shard id and offset of each window found in an earlier slice of its anchor.

    Adjacent slices are merged pairwise until one remains per anchor. Each search key is prefixed
    with its pair id, so a single vectorised binary search handles all pairs.
    """
    data, lengths = from_binary_array(slices["passage"])
    offsets, sizes = from_binary_array(slices["suffixes"])
    slice_indices = lengths_to_row_indices(sizes)
    positions = lengths_to_offsets(lengths)[slice_indices] + offsets
    anchor_starts, n_slices = find_runs(slices["anchor"].to_numpy())
    first_slice, slice_counts = (
        np.repeat(values, n_slices)[slice_indices]
        for values in (anchor_starts, n_slices)
    )
    slice_ranks = slice_indices - first_slice
    padded_windows = sliding_window_view(
        np.concatenate([np.zeros(4, np.uint8), data]), 4 + width
    )

    def build_search_keys(indices: np.ndarray, merge_size: int) -> np.ndarray:
        keys = padded_windows[positions[indices]]
        pair_ids = first_slice[indices] + slice_ranks[indices] // (2 * merge_size)
        keys[:, :4] = pair_ids.astype(">u4").view(np.uint8).reshape(-1, 4)
        return keys.view(f"S{4 + width}").ravel()

    is_duplicate = np.zeros(len(positions), dtype=bool)
    windows, merge_size = np.arange(len(positions)), 1
    while len(windows := windows[slice_counts[windows] > merge_size]):
        is_later = slice_ranks[windows] & merge_size > 0
        earlier = windows[~is_later]
        later = windows[is_later]
        earlier_keys = build_search_keys(earlier, merge_size)
        later_keys = build_search_keys(later, merge_size)
        insertion_points = np.searchsorted(earlier_keys, later_keys)
        is_match = earlier_keys.take(insertion_points, mode="clip") == later_keys
        is_duplicate[later[is_match]] = True
        windows = np.insert(earlier, insertion_points[~is_match], later[~is_match])
        merge_size *= 2
    shard_offsets = slices["shard"].to_numpy().astype(np.int64) << _POSITION_BITS
    return (shard_offsets + slices["start"].to_numpy())[
        slice_indices[is_duplicate]
    ] + offsets[is_duplicate]


def _remove_spans(shard: pa.Table, spans: pa.Table, whole_characters: bool) -> Columns:
    data, lengths = from_binary_array(shard["text"])
    offsets = lengths_to_offsets(lengths)
    spans = spans.sort_by("start")
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]

    starts, ends = merge_spans(
        starts, ends, np.searchsorted(offsets, starts, side="right")
    )
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    count_by_doc = partial(np.bincount, doc_indices, minlength=len(shard))
    n_kept = lengths - count_by_doc(ends - starts).astype(np.int64)
    return {
        "carried": shard["carried"],
        "n_bytes": lengths,
        "removed_spans": to_span_list_array(
            starts - offsets[doc_indices], ends - offsets[doc_indices], count_by_doc()
        ),
        "kept_bytes": to_binary_array(
            data[~span_mask(starts, ends, len(data))], n_kept
        ),
    }
