"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random
from hashlib import sha256

from wellbooks.llm.word_runs import collapse_runs, repetitive_stretches, run_digests, runs, text_runs


def _plain(words):
    """Every run, by comparing each word with the one a period before it."""
    found, covered = [], set()
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            if words[i] != words[i - q]:
                i += 1
                continue
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - start >= 2 * q:
                smaller = any((start, i, p) in covered for p in range(1, q) if q % p == 0)
                covered.add((start, i, q))
                if not smaller and i - start >= max(6, 4 * q):
                    found.append((start, i - start, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts():
    rng = random.Random(2)
    for size in [0, 1, 5, 6, 7, 12, 30, 80, 200]:
        for letters in (1, 2, 3, 8):
            for _ in range(8):
                words = [b"%d" % rng.randrange(letters) for _ in range(size)]
                yield words
                if size > 10:
                    a, p = rng.randrange(size), rng.randint(1, 9)
                    yield [words[i] if i < a else words[min(size - 1, a + (i - a) % p)] for i in range(size)]


def test_runs_equal_a_search_over_all_periods():
    for words in _texts():
        assert runs(words) == _plain(words)
        assert text_runs(words) == _plain(words)


def test_stretches_without_runs_are_left_out():
    rng = random.Random(4)
    line = [b"%d" % rng.randrange(1000) for _ in range(40)]
    assert repetitive_stretches(line + [b"x"] + line) == []
    start, end = repetitive_stretches(line + [b"a", b"b"] * 5 + line)[0]
    assert start <= 40 and end >= 50


def test_long_periodic_texts():
    assert text_runs([b"a"] * 60000) == [(0, 60000, 1)]
    words = [b"%d" % (i % 9000) for i in range(60000)]
    assert text_runs(words) == [(0, 60000, 9000)]


def test_documents_with_odd_rows(spark):
    rows = [(1, "so so so so so so it goes"), (2, None), (3, ""), (4, " \n"), (5, "a b a b a b a b a b c"), (5, "a b a b a b a b a b c"),
            (None, "é é é\x0bé é\té"), (6, "x " * 5), (7, "k k k k k k and k k k k k k")]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in rows], "doc_id long, text string, start int, runs string")
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    assert got == [(0, [(0, 6, 1)], "é"), (1, [(0, 6, 1)], "so it goes"), (2, [], ""), (3, [], ""), (4, [], ""),
                   (5, [(0, 10, 2)], "a b c"), (5, [(0, 10, 2)], "a b c"), (6, [], "x x x x x"),
                   (7, [(0, 6, 1), (7, 6, 1)], "k and k")]
    digest = {r.doc_id: r for r in run_digests(docs).collect()}
    assert digest[7][1:6] == (2, 0, 6, 1, 6000)
    assert digest[7].runs_sha256 == sha256(b"0,6,1\n7,6,1\n").hexdigest()
    assert digest[5][1:6] == (1, 0, 10, 2, 5000)
    assert digest[2][1:6] == (0, None, None, None, None)
    assert digest[2].runs_sha256 == digest[2].collapsed_sha256 == sha256(b"").hexdigest()
    assert run_digests(docs.limit(0)).count() == 0
