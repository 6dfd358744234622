"""Byte-level BPE encoding and decoding.

Texts are cut into pieces without a regular expression. Every code point has a class
(letter, number, white space, other); with a look at its neighbours it becomes a symbol
that acts on the state of a small automaton. Such actions compose, and composition is
associative, so the state before every character follows from a blocked scan over action
numbers with one lookup table, for a whole batch of texts at once. Each distinct piece is
then merged by rank once and kept.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from wellbooks.llm.workers import share_library
from wellbooks.sources import table_scan

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pieces of more characters are merged one by one and not kept.
LONG = 64

# Character classes.
OTHER, LETTER, NUMBER, SPACE, BREAK = range(5)
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Stands between two texts of a batch: no character of a text.
GAP = sys.maxunicode + 1

# Symbols: a character of a class; an apostrophe that begins a two- or three-character
# contraction; white space that more white space or the end follows; a blank or another
# white space before something else; the gap between texts.
S_OTHER, S_LETTER, S_NUMBER, S_SHORT, S_LONG, S_RUN, S_BLANK, S_LAST, S_GAP = range(9)
# States: what the current piece may go on with.
NEW, IN_OTHER, IN_LETTERS, IN_NUMBERS, ONE_MORE, TWO_MORE, IN_SPACE, AFTER_BLANK = range(8)
# State after a symbol that begins a piece.
BEGIN = [IN_OTHER, IN_LETTERS, IN_NUMBERS, ONE_MORE, TWO_MORE, IN_SPACE, AFTER_BLANK, NEW, NEW]
# (state, symbol): state after a symbol that goes on with the piece.
GO_ON = {
    (IN_OTHER, S_OTHER): IN_OTHER, (IN_OTHER, S_SHORT): IN_OTHER, (IN_OTHER, S_LONG): IN_OTHER,
    (IN_LETTERS, S_LETTER): IN_LETTERS, (IN_NUMBERS, S_NUMBER): IN_NUMBERS, (IN_SPACE, S_RUN): IN_SPACE,
    (AFTER_BLANK, S_OTHER): IN_OTHER, (AFTER_BLANK, S_SHORT): IN_OTHER, (AFTER_BLANK, S_LONG): IN_OTHER,
    (AFTER_BLANK, S_LETTER): IN_LETTERS, (AFTER_BLANK, S_NUMBER): IN_NUMBERS,
    (ONE_MORE, S_LETTER): NEW, (TWO_MORE, S_LETTER): ONE_MORE,
}


@functools.cache
def _classes() -> np.ndarray:
    """Class of every code point, from the Unicode general category."""
    major = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((major.get(unicodedata.category(chr(c))[0], OTHER) for c in range(GAP)), np.uint8, GAP)
    table[WHITE_SPACE] = SPACE
    return np.append(table, np.uint8(BREAK))


@functools.cache
def _actions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All distinct actions that symbol sequences have on the state: each action as the
    states it leads to, the action of each symbol, and the table that composes two."""
    single = [tuple(GO_ON.get((state, s), BEGIN[s]) for state in range(8)) for s in range(9)]
    found = {a: i for i, a in enumerate(dict.fromkeys(single))}
    queue = list(found)
    for a in queue:
        for b in single:
            c = tuple(b[x] for x in a)
            if c not in found:
                found[c] = len(found)
                queue.append(c)
    compose = np.array([[found[tuple(b[x] for x in a)] for b in found] for a in found], np.uint16)
    return np.array(list(found), np.uint8), np.array([found[a] for a in single], np.uint16), compose


def _symbols(points: np.ndarray) -> np.ndarray:
    kind = _classes()[points]
    after = np.append(kind[1:], np.uint8(BREAK))
    symbol = np.array([S_OTHER, S_LETTER, S_NUMBER, S_RUN, S_GAP], np.uint8)[kind]
    last = (kind == SPACE) & (after < SPACE)
    symbol[last] = np.where(points[last] == 32, S_BLANK, S_LAST)
    quote = np.flatnonzero(points[:-2] == ord("'")) if points.size > 2 else np.zeros(0, int)
    if quote.size:
        one, two = points[quote + 1], points[quote + 2]
        symbol[quote[np.isin(one, [ord(c) for c in "stmd"])]] = S_SHORT
        pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        symbol[quote[pair]] = S_LONG
    return symbol


def piece_starts(points: np.ndarray, width: int = 256) -> np.ndarray:
    """Where pieces start in an array of code points whose texts each end with ``GAP``.

    Rows of ``width`` actions are composed from left to right, all rows at once; the
    state at each row's start then follows row by row.
    """
    states, action, compose = _actions()
    symbol = _symbols(points)
    rows = -(-points.size // width)
    padded = np.full(rows * width, S_GAP, np.uint8)
    padded[:points.size] = symbol
    acts = np.ascontiguousarray(action[padded].reshape(rows, width).T)
    for i in range(1, width):
        acts[i] = compose[acts[i - 1], acts[i]]
    enter = np.zeros(rows, np.uint8)
    for row, whole in enumerate(states[acts[-1, :-1]]):
        enter[row + 1] = whole[enter[row]]
    before = np.empty((width, rows), np.uint8)
    before[0] = enter
    before[1:] = states[acts[:-1], enter]
    goes_on = np.zeros((8, 9), bool)
    for pair in GO_ON:
        goes_on[pair] = True
    return np.flatnonzero(~goes_on[before.T.reshape(-1)[:points.size], symbol])


class BytePairs:
    """Encoder and decoder for one table of ranks.

    Up to ``keep`` pieces stay known; beyond that the store starts anew. A Python worker holds
    the store as long as it lives, also while it works for other jobs, so it has to stay small.
    """

    def __init__(self, ranks: dict[bytes, int], keep: int = 1 << 18):
        self.ranks, self.keep = ranks, keep
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.bytes_of[rank] = piece
        self.known: dict[str, bytes] = {}
        self.sizes = np.array([*map(len, self.bytes_of)])
        self.none = len(self.bytes_of)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        split = {ranks[a] * self.none + ranks[b]: rank for piece, rank in ranks.items() for i in range(1, len(piece))
                 if (a := piece[:i]) in ranks and (b := piece[i:]) in ranks}
        self.pairs = np.array([*sorted(split), self.none ** 2])
        self.joined = np.array([*map(split.get, self.pairs[:-1].tolist()), self.none])

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)})

    def _pair_ids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the bytes of two ids joined, ``self.none`` where there is none."""
        pair = left * self.none + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.joined[at], self.none)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece: its adjacent pair of lowest rank is joined, the leftmost first,
        until none is left. All pieces take each step at once."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        out: list[bytes] = [b""] * len(pieces)
        pair = np.full(ids.size, self.none)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        pair[inner] = self._pair_ids(ids[inner], ids[inner + 1])
        while ids.size:
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(np.append(starts, ids.size))
            low = np.minimum.reduceat(pair, starts)
            done = low == self.none
            for i, a, n in zip(owner[starts[done]].tolist(), starts[done].tolist(), lengths[done].tolist()):
                out[i] = ids[a:a + n].astype("<u4").tobytes()
            hits = np.flatnonzero((pair == np.repeat(low, lengths)) & (pair < self.none))
            hits = hits[np.diff(owner[hits], prepend=-1) != 0]
            ids[hits] = pair[hits]
            stay = np.repeat(~done, lengths)
            stay[hits + 1] = False
            shift = np.cumsum(stay) - 1
            ids, owner, pair, hits = ids[stay], owner[stay], pair[stay], shift[hits]
            for left in (hits, hits[(hits > 0) & (owner[hits - 1] == owner[hits])] - 1):
                has = left + 1 < ids.size
                has[has] = owner[left[has]] == owner[left[has] + 1]
                pair[left] = self.none
                left = left[has]
                pair[left] = self._pair_ids(ids[left], ids[left + 1])
        return out

    def merge_long(self, piece: bytes) -> bytes:
        """The same for one long piece, with a heap that yields the next pair."""
        parts: list[bytes] = [piece[i:i + 1] for i in range(len(piece))]
        n, ranks = len(parts), self.ranks
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1) if (r := ranks.get(parts[i] + parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue  # one of the two has been joined with something else
            parts[i], parts[j], after[i] = a + b, b"", after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (r := ranks.get(parts[x] + parts[y])) is not None:
                    heapq.heappush(heap, (r, x, parts[x], parts[y]))
        return np.array([ranks[p] for p in parts if p], "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        joined = "".join([t + "\0" for t in texts])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        points[ends] = GAP
        starts = piece_starts(points)
        first = np.searchsorted(starts, np.append(0, ends[:-1] + 1)).tolist()
        last = np.searchsorted(starts, ends).tolist()
        cuts = starts.tolist()
        pieces = [joined[i:j] for i, j in zip(cuts, cuts[1:])]
        ids = list(map(self.known.get, pieces))
        if new := {p for p, i in zip(pieces, ids) if i is None}:
            if len(self.known) + len(new) > self.keep:
                self.known.clear()
                new = set(pieces)
            short = [p for p in new if len(p) <= LONG]
            self.known.update(zip(short, self.merge([p.encode() for p in short])))
            ids = [self.known.get(p) or self.merge_long(p.encode()) for p in pieces]
        for a, b in zip(first, last):
            yield b"".join(ids[a:b])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, ids: bytes) -> np.ndarray:
        """Byte offset in the text at which each id starts."""
        sizes = self.sizes[np.frombuffer(ids, "<u4")]
        return np.cumsum(sizes) - sizes


@functools.cache
def _coder(name: str) -> BytePairs:
    return BytePairs.from_file(SparkFiles.get(name))


def _blocks(texts: Iterable[str], chars: int = 500_000) -> Iterator[list[str]]:
    """The texts in blocks of about ``chars`` characters; a longer text is a block alone."""
    block, size = [], 0
    for t in texts:
        if block and size + len(t) > chars:
            yield block
            block, size = [], 0
        block.append(t)
        size += len(t)
    if block:
        yield block


def _send_ranks(docs: DataFrame, rank_file: str) -> str:
    """Send the rank file to every executor and return its name there."""
    share_library(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(rank_file)
    return os.path.basename(rank_file)


def _encoded(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple[pa.Array, BytePairs, list[bytes]]]:
    """Document ids, coder and token ids of each block of texts."""
    coder = _coder(name)
    for batch in batches:
        at = 0
        for block in _blocks(t.as_py() or "" for t in batch.column("text")):
            yield batch.column("doc_id").slice(at, len(block)), coder, list(coder.encode(block))
            at += len(block)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, ids and the byte offsets at which they start, for every row of ``docs``.

    Null text counts as empty and gives no ids. Other columns are ignored. ``rank_file`` is
    a path on the driver; the file is sent to every executor.
    """
    name = _send_ranks(docs, rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, coder, found in _encoded(batches, name):
            bounds = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype("i4")
            starts = np.concatenate([np.zeros(0, "i4"), *map(coder.offsets, found)]).astype("i4")
            ids = np.frombuffer(b"".join(found), "<i4")
            yield pa.RecordBatch.from_arrays([doc_ids, pa.ListArray.from_arrays(bounds, ids), pa.ListArray.from_arrays(bounds, starts)],
                                             ["doc_id", "ids", "offsets"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, offsets array<int>")


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, number of ids, digest of the ids, and digest of the bytes they decode to."""
    name = _send_ranks(docs, rank_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, coder, found in _encoded(batches, name):
            yield pa.RecordBatch.from_arrays([
                doc_ids, pa.array([len(ids) // 4 for ids in found], pa.int64()), pa.array([hashlib.sha256(ids).hexdigest() for ids in found]),
                pa.array([hashlib.sha256(coder.decode(ids)).hexdigest() for ids in found])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_byte_bpe(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the 50k vocabulary of the tokenizer folder and decode it again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(table_scan(spark, data_dir, "documents", ["doc_id", "text"]), os.path.join(folder, RANK_FILE))
