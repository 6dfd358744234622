"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal) that no
neighbouring word extends. Runs come from a suffix automaton of the words. Its suffix links
form a tree; the path from the root to the state of a prefix stands for all suffixes of that
prefix. Each word in turn accesses its path, as in a link-cut tree: the path falls into
segments by where their strings last ended before, and takes the new end as its colour. A
segment that last ended d words ago and holds a string of at least d words shows a square of
period d, which ends at this word; the string's length says how far back the run reaches.

The automaton reads only stretches that can hold a run at all. A long run repeats each of its
sequences of five words within a period; other places are sorted out by hashes first, which
costs far less and never drops a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellbooks.llm.words import window_hashes
from wellbooks.llm.workers import share_library

# A run counts from this number of words and of periods on.
LEAST_WORDS, LEAST_PERIODS = 6, 4
# Words of the sequences that a run must repeat: with six words or four periods, each one recurs within the run.
SEQUENCE = 5


def repetitive_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """(start, end) of stretches that together hold every run of ``words``, in order.

    In a run of length n, each sequence of five words recurs at most n / 4 words away. What
    fails this within its stretch is cut out, again and again until nothing changes.
    """
    found = window_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), SEQUENCE)
    at = np.arange(found.size)
    while at.size:
        stretch = np.cumsum(np.diff(at, prepend=at[0]) > 1)
        size = np.bincount(stretch)[stretch] + SEQUENCE - 1
        key = found[at] ^ (stretch.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(key, kind="stable")
        gap = np.where(key[order][1:] == key[order][:-1], np.diff(at[order]), len(words))
        nearest = np.empty(at.size, np.int64)
        nearest[order] = np.minimum(np.append(gap, len(words)), np.append(len(words), gap))
        kept = at[nearest * LEAST_PERIODS <= size]
        if kept.size == at.size:
            first = np.flatnonzero(np.diff(stretch, prepend=-1))
            return list(zip(at[first].tolist(), (at[np.append(first[1:], at.size) - 1] + SEQUENCE).tolist()))
        at = kept
    return []


def suffix_automaton(words: list[bytes]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state, and the state of each prefix."""
    moves: list[dict[bytes, int]] = [{}]
    link, length, prefix, last = [-1], [0], [], 0
    for word in words:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and word not in moves[state]:
            moves[state][word] = new
            state = link[state]
        if state >= 0:
            target = moves[state][word]
            if length[target] > length[state] + 1:
                split = len(moves)
                moves.append(moves[target].copy())
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = split
                while state >= 0 and moves[state].get(word) == target:
                    moves[state][word] = split
                    state = link[state]
                target = split
            link[new] = target
        prefix.append(new)
        last = new
    return link, length, prefix


def _heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The top state of the heavy path that each state of the link tree lies on."""
    order = np.argsort(np.array(length), kind="stable").tolist()
    size, heavy = [1] * len(link), [-1] * len(link)
    for state in reversed(order[1:]):
        above = link[state]
        size[above] += size[state]
        if heavy[above] < 0 or size[state] > size[heavy[above]]:
            heavy[above] = state
    top = list(range(len(link)))
    for state in order:
        if heavy[state] >= 0:
            top[heavy[state]] = top[state]
    return top


def runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least six words and four periods, by start and period.

    The segments of a heavy path lie on a stack, the one nearest the root on top, each as the length
    of its longest string and the place where that last ended. An access takes whole segments off.
    """
    link, length, prefix = suffix_automaton(words)
    top = _heavy_paths(link, length)
    segments: list[list[tuple[int, int]]] = [[] for _ in link]
    found = []
    for end, state in enumerate(prefix):
        seen = -1
        while state > 0:
            stack, depth = segments[top[state]], length[state]
            deepest = []
            while stack and stack[-1][0] <= depth:
                deepest.append(stack.pop())
            if stack and (not deepest or deepest[-1][0] < depth):
                deepest.append((depth, stack[-1][1]))
            stack.append((depth, end))
            for longest, before in reversed(deepest):
                if before == seen:
                    continue
                seen, period = before, end - before
                if (longest + period >= max(LEAST_WORDS, LEAST_PERIODS * period)
                        and (end + 1 == len(words) or words[end + 1] != words[before + 1])):
                    found.append((end - longest - period + 1, longest + period, period))
            state = link[top[state]]
    return sorted(found, key=lambda r: (r[0], r[2]))


def text_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """The runs of a whole text, whose repetitive stretches are searched one by one."""
    found = [(start + at, size, period) for start, end in repetitive_stretches(words) for at, size, period in runs(words[start:end])]
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, without those that a run repeats after its first period."""
    if not found:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, size, period in found:
        change[start + period] += 1
        change[start + size] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed text of every row of ``docs`` (doc_id, text), in one pass without a shuffle.

    ``runs`` lists start, length and period in words, by start and period; ``collapsed`` keeps the
    first period of each run, words joined by one blank. Null and empty texts have no run and an
    empty collapsed text. Repeated rows stay repeated, other columns are ignored, and an empty table
    gives an empty result. A stretch that repeats itself takes about a kilobyte of memory a word.
    """
    share_library(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, texts = [], []
            for text in batch.column("text"):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                found = text_runs(words)
                lists.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(collapse(words, found).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lists, pa.list_(run)), pa.array(texts, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with the most periods, and digests of all runs and of
    the collapsed text. Ties go to the smallest start, then period; without a run its columns are null."""

    def rank(r: Column) -> Column:
        # Quotients of whole numbers below 2^26 are equal as doubles only if they are equal.
        return F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
                        r["length"].alias("length"))

    best = F.array_max(F.transform("runs", rank))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
