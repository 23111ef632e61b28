"""Vectorised construction of suffix arrays and longest common prefix (LCP) arrays."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from airledger.llm.arrays import run_start_mask

_COMPARE_BATCH_SIZE = 2**22


def suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, for symbols in [0, 2**31).

    Uses the prefix doubling of Larsson and Sadakane ("Faster suffix sorting", 2007). Suffixes that
    share their first h symbols form a group, ranked by its first index. Sorting a group by the rank
    of the suffix h positions later doubles h. Singleton groups are skipped in later rounds.

    With ``depth``, suffixes that share their first ``depth`` symbols are adjacent in arbitrary order.
    """
    size = len(symbols)
    keys, prefix_length = _pack_prefixes(symbols)
    order = np.arange(size)
    rank = np.zeros(size + 1, dtype=np.int64)
    suffixes, slots = np.arange(size), np.arange(size)
    while len(slots):
        by_key = np.argsort(keys)
        suffixes = suffixes[by_key]
        order[slots] = suffixes
        if depth is not None and prefix_length >= depth:
            break
        is_group_start = run_start_mask(keys[by_key])
        groups = np.maximum.accumulate(slots * is_group_start) + 1
        rank[suffixes] = groups
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        suffixes = suffixes[unsorted]
        slots = slots[unsorted]
        keys = groups[unsorted] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        prefix_length *= 2
    return order


def build_lcp_array(
    symbols: np.ndarray, order: np.ndarray, depth: int | None = None
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``depth``.

    Kasai et al. ("Linear-time longest-common-prefix computation", 2001) visit the suffixes in text
    order: if one has an LCP of h, the suffix d positions later has an LCP of at least h - d, so the
    comparison resumes there. Here d halves at each step, so the lengths computed so far give lower
    bounds for an equally large batch of new suffixes.
    """
    size = len(symbols)
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    limits = np.minimum(size - np.maximum(np.arange(size), predecessors), depth or size)
    padded = np.concatenate([symbols, np.zeros(size + 8, dtype=symbols.dtype)])
    lcp = np.zeros(size, dtype=np.int64)
    first = np.arange(min(size, 1))
    lcp[first] = _extend_common_prefixes(
        padded, first, predecessors[first], lcp[first], limits[first]
    )
    for power in reversed(range(size.bit_length())):
        distance = 2**power
        starts = np.arange(distance, size, 2 * distance)
        known_lcp = lcp[starts - distance]
        predecessor_starts = predecessors[starts]
        lower_bounds = np.maximum(known_lcp - distance, 0)
        if depth is not None:
            # Ties are in arbitrary order, so the bound only holds for the same pair of occurrences.
            lower_bounds[
                (known_lcp == depth)
                & (predecessor_starts != predecessors[starts - distance] + distance)
            ] = 0
        lcp[starts] = _extend_common_prefixes(
            padded, starts, predecessor_starts, lower_bounds, limits[starts]
        )
    return lcp[order]


def _pack_prefixes(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into an int64, returning the keys and the prefix length."""
    shifted = symbols.astype(np.int64) + 1
    bits = int(shifted.max(initial=1)).bit_length()
    keys = np.zeros(len(symbols), dtype=np.int64)
    for offset in range(63 // bits):
        keys <<= bits
        keys[: len(shifted[offset:])] |= shifted[offset:]
    return keys, 63 // bits


def _extend_common_prefixes(
    padded: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    lcp: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Extend the known common prefix of each suffix pair, comparing progressively wider chunks."""
    pending = np.flatnonzero(
        (lcp < limits) & (padded[left_starts + lcp] == padded[right_starts + lcp])
    )
    width = 8
    while len(pending):
        windows = sliding_window_view(padded, width)
        n_matched = lcp[pending]
        mismatches = (
            windows[left_starts[pending] + n_matched]
            != windows[right_starts[pending] + n_matched]
        )
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lcp[pending] = n_matched = n_matched + np.where(
            is_full_match, width, first_mismatch
        )
        pending = pending[is_full_match & (n_matched < limits[pending])]
        width = max(
            8,
            min(2 * width, _COMPARE_BATCH_SIZE // (len(pending) + 1), len(padded) // 2),
        )
    return np.minimum(lcp, limits)
