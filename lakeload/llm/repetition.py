"""Find passages that say the same words over and over, and keep one round of them.

A run is a stretch of words with a period: each word equals the one a period
before it. Runs are made of squares, which are stretches of two equal halves, and
squares are caught while words are appended. Whenever 2, 4, 8, ... words are
complete, a catcher holds on to that block. Each further word completes a new
suffix of the same length, which is compared with the one block that lies at a
distance the catcher is responsible for. So a word costs one comparison for each
block length, of hashes that stand for whole blocks. Squares that were caught
with the same period and touch each other merge into a run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has this many words at least, and this many periods.
LEAST, PERIODS = 6, 4
#: Words of short texts that are searched together.
TOGETHER = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


class SquareCatcher:
    """Catches squares in a sequence of whole numbers that grows at its end.

    A block of ``size`` items waits for its return between 2/3 and 4/3 of its
    size later. Any run of four periods or more holds such a block and its return
    in full, whatever its period and wherever it begins.
    """

    def __init__(self, longest: int | None = None):
        """``longest`` is the length of the longest run that can occur, if that is known."""
        self.longest, self.length = longest, 0
        self.items, self.sums = np.zeros(0, np.int64), np.zeros(1, np.uint64)
        self.powers, self.unpowers = np.ones(1, np.uint64), np.ones(1, np.uint64)
        self.caught: dict[int, list[np.ndarray]] = {}

    @staticmethod
    def distances(size: int) -> tuple[int, int]:
        """Where a block's return may begin, counted from its own beginning."""
        return (2 * size + 1) // 3, (4 * size - 2) // 3

    def _grow(self, length: int) -> None:
        if length > len(self.items):
            room = max(length, 2 * len(self.items))
            self.items = np.concatenate([self.items, np.zeros(room - len(self.items), np.int64)])
            self.sums = np.concatenate([self.sums, np.zeros(room + 1 - len(self.sums), np.uint64)])
            steps = np.full(room + 1, _BASE, np.uint64), np.full(room + 1, _UNBASE, np.uint64)
            steps[0][0] = steps[1][0] = 1
            self.powers, self.unpowers = map(np.cumprod, steps)

    def append(self, items: np.ndarray) -> None:
        """Add items at the end and compare each suffix that they complete."""
        old, self.length = self.length, self.length + len(items)
        self._grow(self.length)
        self.items[old:self.length] = items
        mixed = (items.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        self.sums[old + 1:self.length + 1] = self.sums[old] + np.cumsum(mixed * self.powers[old:self.length])
        size = 2
        while size < self.length and (self.longest is None or PERIODS * self.distances(size)[0] <= self.longest):
            nearest, furthest = self.distances(size)
            suffixes = np.arange(max(old - size + 1, nearest), self.length - size + 1)
            blocks = (suffixes - nearest) // size * size
            waiting = suffixes - blocks <= furthest
            suffixes, blocks = suffixes[waiting], blocks[waiting]
            same = self._hash(suffixes, size) == self._hash(blocks, size)
            if same.any():
                self.caught.setdefault(size, []).append(suffixes[same])
            size *= 2

    def _hash(self, starts: np.ndarray, size: int) -> np.ndarray:
        return (self.sums[starts + size] - self.sums[starts]) * self.unpowers[starts]

    def runs(self, least: int = LEAST) -> list[tuple[int, int, int]]:
        """``(start, length, period)`` of every run so far, by start, then period.

        Each has its smallest period, at least four times and ``least`` items in
        all, and can't be extended. The items themselves decide, not their hashes.
        """
        found: dict[tuple[int, int], int] = {}
        reach = np.zeros(self.length + 1, np.int64)  # how far the known runs at each place go on
        for size, caught in sorted(self.caught.items()):
            suffixes = np.concatenate(caught)
            blocks = (suffixes - self.distances(size)[0]) // size * size
            # Within a run of a shorter period, the only other periods are its multiples.
            new = reach[blocks] < suffixes + size
            blocks, periods = blocks[new], (suffixes - blocks)[new]
            if not len(blocks):
                continue
            order = np.lexsort((blocks, periods))
            blocks, periods = blocks[order], periods[order]
            first = np.flatnonzero(np.append(True, (np.diff(periods) != 0) | (np.diff(blocks) != size)))
            last = np.append(first[1:], len(blocks)) - 1
            fresh = []
            for block, end, period in zip(blocks[first].tolist(), blocks[last].tolist(), periods[first].tolist()):
                # The blocks before and after differ from their return, so the run ends within them.
                low, high = max(0, block - size), min(self.length - period, end + 2 * size)
                same = self.items[low:high] == self.items[low + period:high + period]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]))).tolist()
                for a, b in zip(edges[::2], edges[1::2]):
                    if b - a + period >= max(least, PERIODS * period):
                        fresh.append((low + a, low + b + period, period))
            for start, end, period in fresh:
                if found.setdefault((start, end), period) == period:
                    np.maximum(reach[start:end], end, out=reach[start:end])
        return sorted((start, end - start, period) for (start, end), period in found.items())


def find_runs(texts: list[list[bytes]], least: int = LEAST) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, a list of words. Short texts pass through one catcher, with a barrier after each."""
    out: list[list[tuple[int, int, int]]] = []
    groups: list[list[list[bytes]]] = []
    room = 0
    for words in texts:
        if room < len(words) or not groups:
            groups.append([])
            room = TOGETHER
        groups[-1].append(words)
        room -= len(words) + 1
    for group in groups:
        codes = {w: i for i, w in enumerate(dict.fromkeys(w for words in group for w in words))}
        barriers, catcher = len(codes), SquareCatcher(max(map(len, group)))
        starts = np.cumsum([0, *(len(words) + 1 for words in group)])
        items = np.zeros(starts[-1], np.int64)
        for i, (start, words) in enumerate(zip(starts.tolist(), group)):
            items[start:start + len(words)] = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
            items[start + len(words)] = barriers + i
        catcher.append(items)
        found: list[list[tuple[int, int, int]]] = [[] for _ in group]
        for start, length, period in catcher.runs(least):
            text = int(np.searchsorted(starts, start, "right")) - 1
            found[text].append((start - int(starts[text]), length, period))
        out += found
    return out


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats, joined by spaces: of each run, its first period stays."""
    if runs:
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period:start + length] = True
        words = [words[i] for i in np.flatnonzero(~dropped).tolist()]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, least: int = LEAST, text_col: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row of ``docs``.

    ``runs`` lists the ``start`` (number of its first word, from 0), ``length``
    and ``period``, in words, of each run of the whole text, by start, then
    period. ``collapsed`` is the text without the repetitions, its words joined by
    single spaces. Words are split at ASCII white space. NULL and texts without
    words have no runs and collapse to an empty text. Columns of these names in
    ``docs`` are replaced. Empty in, empty out.
    """
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    def found(texts: pd.Series) -> pd.DataFrame:
        runs, collapsed, texts = [], [], texts.tolist()
        for i in range(0, len(texts), 256):  # words of a few texts at a time are held as objects
            words = [(t or b"").split() for t in texts[i:i + 256]]
            some = find_runs(words, least)
            runs += [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in some]
            collapsed += map(collapse, words, some)
        return pd.DataFrame({"runs": runs, "collapsed": collapsed})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    row = docs.select(F.struct(*kept).alias("row"), found(F.col(text_col).cast("binary")).alias("found"))
    return row.select("row.*", "found.runs", F.col("found.collapsed").cast("string").alias("collapsed"))
