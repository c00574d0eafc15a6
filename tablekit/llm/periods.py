"""Periodic runs: stretches of a text that repeat the same words at least four times in a row.

Stuck generators and scraped lists write such text. A run with period q is found from its Lyndon root,
the smallest rotation of the q repeated words: it ends where the next smaller suffix of the text starts.
From there the run is followed in both directions. How far two places of the text agree is read from a
suffix tree in constant time; a second tree, over the reversed text, answers the same to the left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.texts import raw_texts

MIN_WORDS = 6
MIN_REPEATS = 4


def suffix_tree(text: list[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
    """Ukkonen's suffix tree: per node the span of ``text`` above it and its children by first word.

    The last word of ``text`` must occur only there. Node 0 is the root; leaves have no children.
    """
    start, end, link, children = [0], [0], [0], [{}]
    node = edge = length = pending = 0
    for here, word in enumerate(text):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = here
            child = children[node].get(text[edge])
            if child is None:
                children[node][text[edge]] = len(start)
                start.append(here)
                end.append(len(text))
                link.append(0)
                children.append(None)
                inner = node
            else:
                span = end[child] - start[child]
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                middle = start[child] + length
                if text[middle] == word:
                    link[unlinked] = node
                    length += 1
                    break
                inner = len(start)
                children[node][text[edge]] = inner
                start += [start[child], here]
                end += [middle, len(text)]
                link += [0, 0]
                children += [{text[middle]: child, word: inner + 1}, None]
                start[child] = middle
            # Each inner node links to the one for its text without the first word.
            link[unlinked] = inner
            unlinked = inner
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = here - pending + 1
        link[0] = 0
    return start, end, children


class Agreement:
    """How many words two suffixes of a text have in common, for many pairs at a time."""

    def __init__(self, text: list[int]):
        start, end, children = suffix_tree(text)
        order, shared = [], []
        # A tour through the tree in the order of the words. The lowest node that it passes between two
        # leaves is their common ancestor, and its depth the length of what they share.
        lowest, way = 0, [(0, 0)]
        while way:
            node, depth = way.pop()
            lowest = min(lowest, depth)
            if children[node] is None:
                order.append(start[node] - depth)
                shared.append(lowest)
                lowest = len(text)
            else:
                depth += end[node] - start[node]
                way += [(child, depth) for _, child in sorted(children[node].items(), reverse=True)]
        self.rank = np.empty(len(text), np.int64)
        self.rank[order] = np.arange(len(text))
        # Row k holds the minimum of 2**k neighbours, so any range is covered by two entries.
        self.minima = [np.array(shared, np.int32)]
        for k in range(len(text).bit_length() - 1):
            row = self.minima[-1].copy()
            np.minimum(row[:-1 << k], row[1 << k:], out=row[:-1 << k])
            self.minima.append(row)
        self.minima = np.stack(self.minima)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        row = np.frexp(high - low)[1] - 1
        return np.minimum(self.minima[row, low], self.minima[row, high - (1 << row)])


def root_lengths(rank: list[int]) -> list[int]:
    """Distance from each suffix to the next one of smaller rank: the longest Lyndon word there."""
    following = [0] * len(rank)
    for i in range(len(rank) - 1, -1, -1):
        j = i + 1
        while j < len(rank) and rank[j] > rank[i]:
            j += following[j]
        following[i] = j - i
    return following


def runs_within(codes: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs of ``codes``, which holds numbers from 1."""
    size = len(codes)
    forward = Agreement([*codes.tolist(), 0])
    backward = Agreement([*codes[::-1].tolist(), 0])
    # Every run has a Lyndon root in the order of the words or in the opposite order.
    periods = np.concatenate([root_lengths(rank.tolist())[:size] for rank in (forward.rank, -forward.rank)])
    places = np.tile(np.arange(size), 2)
    inside = places + periods <= size
    places, periods = places[inside], periods[inside]
    right = forward(places, places + periods)
    left = backward(size - places, size - places - periods)
    found = np.stack([places - left, left + periods + right, periods], axis=1)
    long = found[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * periods)
    return np.unique(found[long], axis=0)


def repetitive_parts(codes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches outside which no run can lie: every three words in a row stand there three times.

    In a run of at least six words and four periods, each three neighbours occur three times or more.
    """
    if len(codes) < MIN_WORDS:
        return []
    mix = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    threes = (mix[:-2] * np.uint64(3) + mix[1:-1]) * np.uint64(5) + mix[2:]
    _, which, times = np.unique(threes, return_inverse=True, return_counts=True)
    often = np.diff(np.concatenate([[0], times[which] > 2, [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(often == 1), np.flatnonzero(often == -1) + 2
    return [(a, b) for a, b in zip(starts.tolist(), ends.tolist()) if b - a >= MIN_WORDS]


def find_runs(words: list[bytes]) -> np.ndarray:
    """Rows (start, length, period) of the runs of ``words``, by start, then period."""
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words), 1)}
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    found = [runs_within(codes[start:end]) + [start, 0, 0] for start, end in repetitive_parts(codes)]
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that a run holds after its first period."""
    if not len(runs):
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def periodic_runs(text: Column) -> Column:
    """Struct of ``runs`` (start, length, period; counted in words from 0) and ``collapsed`` text.

    A run is a stretch of words with smallest period ``period``, of at least six words and four periods,
    that goes on with this period at neither end. ``collapsed`` keeps the first period of each run and
    all words outside, joined by one space. A null or empty text has no runs and collapses to nothing.
    One document is worked on at a time; its memory grows with the repetitive parts of its text.
    """
    @F.arrow_udf("runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING")
    def over_batch(texts: pa.Array) -> pa.Array:
        runs, collapsed, ends = [np.empty((0, 3), np.int64)], [], [0]
        for raw in raw_texts(texts):
            words = raw.split()
            runs.append(find_runs(words))
            ends.append(ends[-1] + len(runs[-1]))
            collapsed.append(b" ".join(collapse(words, runs[-1])))
        fields = pa.StructArray.from_arrays(
            [pa.array(column) for column in np.concatenate(runs).T], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return over_batch(text)


def summarize_runs(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with the most repeats, and digests of runs and text.

    Of runs with equally many repeats the first counts, then that with the shorter period. Without
    runs its four columns are null. Rows are judged one by one, also those that repeat a ``doc_id``.
    """
    strongest = F.expr("""
        reduce(found.runs, CAST(NULL AS STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>),
               (best, run) -> IF(best IS NULL OR run.length * best.period > best.length * run.period, run, best))""")
    listed = F.array_join(F.transform("found.runs", lambda run: F.concat_ws(
        "", F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return (documents.select("doc_id", periodic_runs(F.col("text")).alias("found"))
            .select("doc_id", F.size("found.runs").cast("long").alias("n_runs"), strongest.alias("run"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "run.start", "run.length", "run.period",
                    F.expr("1000 * run.length div run.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
