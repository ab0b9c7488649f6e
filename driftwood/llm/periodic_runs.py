"""Stretches of words that repeat with one period, and texts with those repeats taken out.

A run of period q lasts as long as each word equals the one q places on. A run of three
periods or more covers at least two neighbours of the grid 0, q, 2q, ..., so for each q
only grid places are tried; over all q that is a harmonic sum, n log n places. From a
place that fits, the run is as long as the two texts there agree, forwards and backwards.

How far they agree is looked up. Only the suffixes at a difference cover are sorted, here
4 of every 13 places: from any two places, less than 13 words on, both stand at sampled
places at once. So a few words are compared, and the smallest common prefix between the
two in the order of the sampled suffixes, out of a sparse table, gives the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.token_counts import slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
CYCLE = 13
COVER = (0, 1, 3, 9)  # every difference modulo 13 is one between two of these
_PAIRS = 1 << 20


def _cover_starts() -> np.ndarray:
    """For each difference modulo the cycle, a place of the cover from which it leads to another."""
    return np.array([next(a for a in COVER if (a + d) % CYCLE in COVER) for d in range(CYCLE)])


class CommonPrefixes:
    """Looks up how many words agree from two places of ``codes`` on."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.starts = _cover_starts()
        # Values of their own end every comparison before it leaves the text.
        top = int(codes.max(initial=0)) + 1
        self.codes = np.concatenate([codes, np.arange(top, top + 2 * CYCLE)])
        places = np.arange(n + CYCLE)
        sampled = places[np.isin(places % CYCLE, COVER)]
        blocks = [self.codes[sampled + k] for k in range(CYCLE)]
        order = np.lexsort(blocks[::-1])
        new = np.zeros(len(sampled), bool)
        for block in blocks:
            new[1:] |= block[order[1:]] != block[order[:-1]]
        levels, width = [self._ranks(sampled, order, new, n)], CYCLE
        while levels[-1].max() < len(sampled) and width < n:
            now = levels[-1]
            first, then = now[sampled], now[np.minimum(sampled + width, len(now) - 1)]
            order = np.lexsort((then, first))
            new = np.concatenate([[False], (first[order[1:]] != first[order[:-1]]) | (then[order[1:]] != then[order[:-1]])])
            levels.append(self._ranks(sampled, order, new, n))
            width *= 2
        self.rank = levels[-1]
        self.table = [self._neighbours(levels, sampled[order])]
        while 2 << len(self.table) - 1 <= len(sampled) - 1:
            half, last = 1 << len(self.table) - 1, self.table[-1]
            self.table.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _ranks(sampled: np.ndarray, order: np.ndarray, new: np.ndarray, n: int) -> np.ndarray:
        """The rank of each place, from 1, equal ones alike; 0 where nothing is sampled or the text is over."""
        ranks = np.zeros(n + 2 * CYCLE, np.int32)
        ranks[sampled[order]] = np.cumsum(new) + 1
        return ranks

    def _neighbours(self, levels: list[np.ndarray], places: np.ndarray) -> np.ndarray:
        """Words that each sampled suffix shares with the next one in order."""
        a, b = places[:-1].copy(), places[1:].copy()
        shared, last = np.zeros(len(a), np.int64), len(self.rank) - 1
        for k in reversed(range(len(levels))):
            now = levels[k]
            x = now[np.minimum(a, last)]
            same = (x == now[np.minimum(b, last)]) & (x > 0)
            step = same * (CYCLE << k)
            a, b, shared = a + step, b + step, shared + step
        return (shared + self._compare(a, b, np.full(len(a), CYCLE))).astype(np.int32)

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words that agree from a and b on, up to ``most``, one after the other."""
        shared, open_ = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(open_):
            at = shared[open_]
            open_ = open_[self.codes[a[open_] + at] == self.codes[b[open_] + at]]
            shared[open_] += 1
            open_ = open_[shared[open_] < most[open_]]
        return shared

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from a and b on, for two arrays of different places."""
        ahead = (self.starts[(b - a) % CYCLE] - a) % CYCLE
        shared = self._compare(a, b, ahead)
        far = np.flatnonzero(shared == ahead)
        x, y = self.rank[a[far] + ahead[far]] - 1, self.rank[b[far] + ahead[far]] - 1
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            of = level == k
            shared[far[of]] += np.minimum(self.table[k][low[of]], self.table[k][high[of] - (1 << k)])
        return shared


def grid_pairs(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of grid places where a run may be.

    ``codes`` holds texts of ``sizes`` words, the longest first, each with a value of its
    own behind it. A place is kept if it and the next place of its grid fit the period,
    and so do the words right after it.
    """
    ends = np.cumsum(sizes + 1)
    places, periods = [], []
    for q in range(1, int(sizes.max(initial=0)) // LEAST_PERIODS + 1):
        part = codes[: ends[np.searchsorted(-sizes, -LEAST_PERIODS * q, "right") - 1]]
        grid = part[::q]
        fits = grid[1:] == grid[:-1]
        at = np.flatnonzero(fits[1:] & fits[:-1]) * q
        for k in range(1, min(q, CYCLE)):
            if not len(at):
                break
            at = at[part[at + k] == part[at + k + q]]
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), q))
    return (np.concatenate(places), np.concatenate(periods)) if places else (np.zeros(0, np.int64),) * 2


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of rows (start, length, period) that share start and length, the one with the smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])[: len(runs)]]


def find_runs(texts: list[np.ndarray]) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in that order; ``texts`` holds numbered words.

    A run has at least 24 words and three periods, no word beside it fits its period, and
    its period is the smallest one that fits it.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    by_size = np.argsort(-sizes, kind="stable")

    def joined(which: np.ndarray) -> np.ndarray:
        top = 1 + max((int(texts[k].max(initial=0)) for k in which), default=0)
        return np.concatenate([np.append(texts[k], top + n) for n, k in enumerate(which)] or [np.zeros(0, np.int64)])

    at, period = grid_pairs(joined(by_size), sizes[by_size])
    starts = np.cumsum(sizes[by_size] + 1) - sizes[by_size] - 1
    text = np.searchsorted(starts, at, "right") - 1
    if not len(at):
        return np.zeros((0, 4), np.int64)
    # Texts without such a place have no run, so only the others are sorted.
    which, again = np.unique(text, return_inverse=True)
    own = by_size[which]
    codes = joined(own)
    begins = np.cumsum(sizes[own] + 1) - sizes[own] - 1
    at = at - starts[text] + begins[again]
    forwards, backwards, last = CommonPrefixes(codes), CommonPrefixes(codes[::-1]), len(codes)
    found = []
    for k in range(0, len(at), _PAIRS):
        i, q = at[k : k + _PAIRS], period[k : k + _PAIRS]
        start = i - backwards(last - i, last - i - q)
        length = i + q + forwards(i, i + q) - start
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        found.append(smallest_periods(np.column_stack([start, length, q])[long]))
    runs = smallest_periods(np.concatenate(found))
    of = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, 0] -= begins[of]
    runs = np.column_stack([own[of], runs])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def without_repeats(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words stay if every run (start, length, period) keeps only its first period."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) == 0


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, its ``runs`` (start, length, period, in words) and the ``collapsed`` text.

    Words are parted by ASCII white space and numbered from 0. Runs are in the order of
    start, then period. The collapsed text has the words that are in no run after its
    first period, with one blank between them. A null text counts as empty; it has no
    runs, and nothing is left of it. Repeated rows are each returned.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                numbers: dict[bytes, int] = {}
                words = [(text or "").encode().split() for text in part.column("text").to_pylist()]
                texts = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in ws), np.int64, len(ws)) for ws in words]
                found = find_runs(texts)
                bounds = np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
                left = []
                for ws, a, b in zip(words, bounds, bounds[1:]):
                    stay = without_repeats(len(ws), found[a:b, 1:]) if b > a else None
                    left.append(b" ".join(ws if stay is None else [ws[k] for k in np.flatnonzero(stay)]).decode())
                runs = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], fields=list(run))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(list(map(len, words)), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), pa.array(left, pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def most_periods(runs: Column) -> Column:
    """The run with the most periods, of equal ones the first; null if there is none."""
    def better(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its most repetitive one, and checksums of runs and collapsed text."""
    found = periodic_runs(docs).withColumn("most", most_periods(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
