"""A compressed full-text index over sequences of symbols: suffix order, BWT and a wavelet tree.

All queries advance together, one symbol a step, as arrays.
"""

from __future__ import annotations

import numpy as np


class BitRank:
    """Bits packed 64 to a word, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros(len(bits) // 64 + 1, np.uint64)
        words.view(np.uint8)[:len(packed)] = packed
        self.words = words
        self.before = np.zeros(len(words), np.uint32)
        np.cumsum(np.bitwise_count(words[:-1]), out=self.before[1:])

    def ones(self, i: np.ndarray) -> np.ndarray:
        """How many of the first ``i`` bits are set."""
        word, bit = i >> 6, (i & 63).astype(np.uint64)
        low = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(low).astype(np.int64)


class WaveletTree:
    """Rank of any symbol in a sequence, one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for bit in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitRank(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(alphabet)
        self.first = self._descend(every, np.zeros(alphabet, np.int64))

    def _descend(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        for bit, rank, zeros in self.levels:
            ones = rank.ones(i)
            i = np.where(symbol >> bit & 1, zeros + ones, i - ones)
        return i

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often ``symbol`` is among the first ``i`` symbols."""
        return self._descend(symbol, i) - self.first[symbol]


class FMIndex:
    """Index of strings of symbols for matches of ``width`` symbols, two or more.

    ``text`` holds the strings one after another, each followed by symbol 0,
    which occurs nowhere else.
    """

    def __init__(self, text: np.ndarray, width: int):
        n, self.width = len(text), width
        alphabet = int(text.max()) + 1
        order, rank = self._ranks(text)
        depth = 1
        while depth < width:
            if 2 * depth >= width:  # the last step: also tell where width - 1 symbols agree
                shorter = (rank, self._shift(rank, width - 1 - depth))
            step = min(depth, width - depth)
            order, rank = self._ranks(rank * np.int64(n + 1) + self._shift(rank, step))
            depth += step
        self.order = order
        self.tree = WaveletTree(text[order - 1], alphabet)
        self.start = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet))])
        self.new = np.diff(rank[order], prepend=0) > 0
        a, b = (x[order] for x in shorter)
        begins = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        self._low = np.repeat(begins, np.diff(np.append(begins, n)))
        self._high = np.repeat(np.append(begins[1:], n), np.diff(np.append(begins, n)))

    @staticmethod
    def _shift(rank: np.ndarray, by: int) -> np.ndarray:
        """The rank ``by`` places on; past the end 0."""
        out = np.zeros_like(rank)
        out[:len(rank) - by] = rank[by:]
        return out

    @staticmethod
    def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of the keys, and each key's rank from 1, equal keys sharing one."""
        order = np.argsort(keys)
        ordered = keys[order]
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.cumsum(np.append(1, ordered[1:] != ordered[:-1]))
        return order, rank

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: the suffixes in [low, high) with ``symbol`` put before them."""
        return (self.start[symbol] + self.tree.rank(symbol, low), self.start[symbol] + self.tree.rank(symbol, high))

    def shorten(self, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after dropping the last symbol of matches of full width."""
        return self._low[low], self._high[low]

    def owners(self, owner: np.ndarray) -> np.ndarray:
        """For each place in suffix order, the smallest ``owner`` among the suffixes that agree over ``width`` symbols."""
        begins = np.flatnonzero(self.new)
        least = np.minimum.reduceat(owner[self.order], begins)
        return np.repeat(least, np.diff(np.append(begins, len(self.order))))

    def search(self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray):
        """Stream strings, all of which occur in the index, from right to left.

        ``ends`` are the places after their last symbols in ``symbols``.  Yields
        (places, low, high) for all places from which ``width`` symbols of the
        string remain: the interval of suffixes that begin with those symbols.
        """
        who = np.argsort(-lengths, kind="stable")
        longest = -lengths[who]
        low, high = np.zeros(len(who), np.int64), np.full(len(who), len(self.order), np.int64)
        for step in range(1, int(lengths.max(initial=0)) + 1):
            alive = int(np.searchsorted(longest, -step, side="right"))
            low, high = low[:alive], high[:alive]
            if step > self.width:
                low, high = self.shorten(low)
            place = ends[who[:alive]] - step
            low, high = self.extend(low, high, symbols[place])
            if step >= self.width:
                yield place, low, high
