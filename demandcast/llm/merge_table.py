"""Merge rules of a byte-pair vocabulary as sorted arrays, looked up for many pairs at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Which token two adjacent tokens form, and the rank at which they merge (lowest first)."""

    def __init__(self, tokens: Sequence[str | bytes], ids: Sequence[int], ranks: Sequence[int]):
        """``tokens[i]`` has the id ``ids[i]`` and merges at ``ranks[i]``; equal ranks are ties."""
        known = dict(zip(tokens, ids))
        rank_of = dict(zip(tokens, ranks))
        keys, merged, merged_ranks, early = [], [], [], []
        for token, rank in rank_of.items():
            for cut in range(1, len(token)):
                left, right = token[:cut], token[cut:]
                if rank_of.get(left, -1) >= rank:
                    early.append(known[left])
                if rank_of.get(right, -1) >= rank:
                    early.append(known[right])
                if left in known and right in known:
                    keys.append(known[left] << 32 | known[right])
                    merged.append(known[token])
                    merged_ranks.append(rank)
        order = np.argsort(np.array(keys, np.int64))
        self.keys = np.array(keys, np.int64)[order]
        self.merged = np.array(merged, np.int32)[order]
        self.ranks = np.array(merged_ranks, np.int32)[order]
        #: Tokens which, once formed, may merge on before further pairs of their own rank do.
        self.merges_on = np.zeros(max(ids) + 1, bool)
        self.merges_on[early] = True

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, merged token) of each pair; NO_MERGE and 0 where the pair doesn't merge."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[at] == keys
        return np.where(hit, self.ranks[at], NO_MERGE).astype(np.int32), np.where(hit, self.merged[at], 0)


def every_other(positions: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Mask that keeps, from the left, each pair that doesn't overlap the one kept before it.

    ``positions`` are the pairs' left symbols in order, ``following`` their right symbols.
    """
    joined = np.zeros(len(positions), bool)
    joined[1:] = following[:-1] == positions[1:]
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(joined, 0, index))
    return (index - run_start) % 2 == 0
