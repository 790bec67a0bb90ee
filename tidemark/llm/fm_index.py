"""An FM-index over a sequence of numbered words, searched for many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order, by doubling the length that is compared.

    ``codes`` are small integers that are never negative; a shorter suffix comes first.
    """
    n = len(codes)
    bits = n.bit_length()
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64) + 1
    order, length = np.argsort(rank, kind="stable"), 1
    while n and rank.max() < n:
        after = np.zeros(n, dtype=np.int64)
        after[: max(0, n - length)] = rank[length:]
        pair = (rank << bits) + after
        if 3 * bits < 64:
            # Sorting numbers that end in their position is several times faster than sorting positions.
            pair = np.sort((pair << bits) + np.arange(n))
            order, pair = pair & ((1 << bits) - 1), pair >> bits
        else:
            order = np.argsort(pair)
            pair = pair[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[1], 1 + np.cumsum(pair[1:] != pair[:-1])])
        length *= 2
    return order


class WaveletMatrix:
    """Ranks in a sequence of integers below ``2 ** levels``: how often a value occurs before a position."""

    def __init__(self, values: np.ndarray, levels: int):
        self.levels = levels
        self.ones, self.zeros = [], []
        for level in range(levels - 1, -1, -1):
            bit = (values >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(values) - int(bit.sum()))
            values = np.concatenate([values[bit == 0], values[bit == 1]])

    def rank(self, value: np.ndarray, before: np.ndarray) -> np.ndarray:
        start, end = np.zeros_like(before), before
        for i in range(self.levels):
            one = ((value >> (self.levels - 1 - i)) & 1).astype(bool)
            ones = self.ones[i]
            start = np.where(one, self.zeros[i] + ones[start], start - ones[start])
            end = np.where(one, self.zeros[i] + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Index of runs of words; 0 separates runs and is never searched for."""

    def __init__(self, words: np.ndarray, every: int = 8):
        """``every``: one suffix position in so many is kept, and the first of each run."""
        words = np.concatenate([words, [0]]).astype(np.int64)
        gaps = words == 0
        # Each separator gets its own code, so suffixes are told apart within their run.
        separators = int(gaps.sum())
        codes = np.where(gaps, np.cumsum(gaps) - 1, words + separators)
        order = suffix_order(codes)
        self.last = words[order - 1]
        top = int(words.max()) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=top + 1))])
        self.ranks = WaveletMatrix(self.last, max(1, top.bit_length()))
        kept = (order % every == 0) | (words[order - 1] == 0)
        self.kept, self.positions = kept, np.where(kept, order, -1)

    def step(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[word] + self.ranks.rank(word, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of equally long ``phrases`` (one per row): phrase number and position of each."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for word in phrases.T[::-1]:
            known = word[alive] < len(self.first) - 1
            alive, low, high = alive[known], low[known], high[known]
            low, high = self.step(word[alive], low), self.step(word[alive], high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        sizes = high - low
        phrase = np.repeat(alive, sizes)
        row = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)
        return phrase, self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of index rows: walk back to a kept position and count the steps."""
        position, waiting, steps = np.full(len(row), -1, np.int64), np.arange(len(row)), 0
        while len(waiting):
            there = self.kept[row]
            position[waiting[there]] = self.positions[row[there]] + steps
            waiting, row, steps = waiting[~there], row[~there], steps + 1
            row = self.step(self.last[row], row)
        return position
