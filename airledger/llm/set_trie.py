"""Jaccard set similarity join using a prefix tree (trie)."""

from fractions import Fraction
from itertools import pairwise

import numpy as np

from airledger.llm.arrays import lengths_to_offsets, lengths_to_row_indices

_TOKENS_PER_STEP = 128
_MEMBERSHIP_BYTES = 2**25


class SetTrie:
    """Trie that stores sets as paths of ascending tokens, sharing common prefixes.

    Paths are sorted lexicographically, so a node is a range of paths, and it branches wherever the
    longest common prefix (LCP) of two adjacent paths equals that of the whole range. A path may
    omit tokens that are unique to its set, so set sizes are passed separately.
    """

    def __init__(self, paths: list[np.ndarray], sizes: np.ndarray, stored: np.ndarray):
        self._paths, self._sizes = paths, sizes
        self._order = np.array(
            sorted(stored, key=lambda idx: paths[idx].astype(">i8").tobytes())
        )
        sorted_paths = [paths[idx] for idx in self._order]
        self._lengths = np.array([len(path) for path in sorted_paths])
        self._forks = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(sorted_paths)], dtype=int
        )
        self._tokens, ranks = np.unique(
            np.concatenate(sorted_paths), return_inverse=True
        )
        self._ranks = np.split(ranks, lengths_to_offsets(self._lengths)[1:-1])

    def link(self, probes: np.ndarray, labels: np.ndarray, threshold: Fraction) -> None:
        """Merge the cluster labels of each probe set and its similar stored sets, in place."""
        batch_size = max(1, _MEMBERSHIP_BYTES // len(self._tokens))
        for start in range(0, len(probes), batch_size):
            self._traverse(probes[start : start + batch_size], labels, threshold)

    def _traverse(
        self, probes: np.ndarray, labels: np.ndarray, threshold: Fraction
    ) -> None:
        """Traverse the trie with a batch of probes, counting their overlaps once per shared edge.

        A probe is pruned from a subtree if it is already linked to every set there, or if its
        overlap cannot reach the threshold even for the subtree's smallest set. The remaining
        overlap is bounded by the rest of the probe's path and of the subtree's longest path.
        """
        membership, probe_keys, probe_ends = self._memberships(probes)
        numerator = threshold.numerator
        scale = threshold.numerator + threshold.denominator
        stack = [
            (0, len(self._order), 0, np.arange(len(probes)), np.zeros(len(probes), int))
        ]
        while stack:
            start, end, depth, active, overlaps = stack.pop()
            members = self._order[start:end]
            path = self._ranks[start]
            if (labels[members] == labels[members[0]]).all():
                is_unlinked = labels[probes[active]] != labels[members[0]]
                active, overlaps = active[is_unlinked], overlaps[is_unlinked]
            lcp = self._forks[start : end - 1]
            branch_depth = lcp.min(initial=len(path))
            max_length = self._lengths[start:end].max()
            min_size = self._sizes[members].min()

            while len(active):
                edge = path[depth : min(depth + _TOKENS_PER_STEP, branch_depth)]
                depth += len(edge)
                overlaps = (
                    overlaps + membership[edge].sum(axis=0, dtype=np.uint8)[active]
                )
                next_keys = active * len(self._tokens) + (
                    path[depth - 1] + 1 if depth else 0
                )
                max_remaining = np.minimum(
                    probe_ends[active] - probe_keys.searchsorted(next_keys),
                    max_length - depth,
                )
                min_scaled_overlap = numerator * (
                    self._sizes[probes[active]] + min_size
                )
                is_candidate = (overlaps + max_remaining) * scale >= min_scaled_overlap
                active, overlaps = active[is_candidate], overlaps[is_candidate]
                if depth == branch_depth:
                    break

            if len(active) and len(members) == 1:
                matched_labels = labels[np.append(probes[active], members)]
                labels[np.isin(labels, matched_labels)] = matched_labels.min()
            elif len(active):
                child_bounds = [
                    start,
                    *(start + 1 + np.flatnonzero(lcp == branch_depth)),
                    end,
                ]
                stack += [
                    (*child, depth, active, overlaps)
                    for child in pairwise(child_bounds)
                ]

    def _memberships(
        self, probes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token membership matrix, sorted (probe, token) keys and probe end offsets."""
        tokens = np.concatenate([self._paths[idx] for idx in probes])
        probe_indices = lengths_to_row_indices(
            np.array([len(self._paths[idx]) for idx in probes])
        )
        ranks = np.searchsorted(self._tokens, tokens)
        in_trie = self._tokens.take(ranks, mode="clip") == tokens
        probe_indices = probe_indices[in_trie]
        ranks = ranks[in_trie]
        membership = np.zeros((len(self._tokens), len(probes)), dtype=np.uint8)
        membership[ranks, probe_indices] = 1
        probe_ends = np.cumsum(np.bincount(probe_indices, minlength=len(probes)))
        return membership, probe_indices * len(self._tokens) + ranks, probe_ends


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())
