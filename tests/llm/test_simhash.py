"""Groups by SimHash fingerprints against comparisons of all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from wellbooks.llm.simhash_anchors import anchors, fingerprint, linked_fingerprints, near_duplicates


def _plain(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(p, seed=42).intdigest() for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values, bits):
    """Smallest id reachable over pairs of (id, fingerprint) that differ in at most ``bits`` bits."""
    root = {i: i for i, _ in values}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, x), (j, y) in itertools.combinations(values, 2):
        if (x ^ y).bit_count() <= bits:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: find(i) for i, _ in values}


def test_fingerprint_counts_bits_of_all_shingles():
    for text in ["", "  \t", "One", "one TWO", "a b c", "a b a b a b a", "Ünï x y\x0bz " * 40, " ".join(map(str, range(40000)))]:
        assert fingerprint(text.encode()) % (1 << 64) == _plain(text)


def test_each_fingerprint_has_one_home_and_shares_it_with_near_ones():
    rng = np.random.default_rng(5)
    x = rng.integers(-1 << 63, 1 << 63, 500)
    rows, home = anchors(x, 0)
    assert rows.tolist() == list(range(500))
    y = x ^ (np.int64(1) << rng.integers(0, 64, 500)) ^ (np.int64(1) << rng.integers(0, 64, 500))
    rows, near = anchors(y, 2)
    reached = set(zip(rows.tolist(), near.tolist()))
    assert len(reached) == len(rows)
    assert all((i, a) in reached for i, a in enumerate(home.tolist()))


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    values = {0, -1, 1, 3, 7}
    for _ in range(60):
        x = rng.getrandbits(64)
        for _ in range(4):
            values.add(x - (1 << 64) if x >> 63 else x)
            x ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
    found = {tuple(r) for r in linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 2).collect()}
    mask = (1 << 64) - 1
    assert found == {(a, b) for a in values for b in values if a < b and ((a ^ b) & mask).bit_count() <= 2}


def test_copies_at_anchors_are_never_broadcast(spark):
    links = linked_fingerprints(spark.range(50).select(F.col("id").alias("fp")), 2)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_documents_with_odd_rows(spark):
    rng = random.Random(8)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    rows = [(10, " ".join(base)), (11, " ".join(base).upper()), (12, " ".join(base[:-1])), (13, None), (14, ""), (15, " \n"),
            (16, "short"), (16, "short"), (17, "x" * 200_000), (None, "short"), (None, "only here without a number")]
    rows += [(100 + i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(0, 300, 7)]
    docs = spark.createDataFrame([(i, t, "x", -1) for i, t in rows], "doc_id long, text string, fp string, component_id int")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    values = sorted({(i, _plain(t)) for i, t in rows if i is not None})
    want = _groups(values, 2)
    for r in got:
        assert r.component_id == (want[r.doc_id] if r.doc_id is not None else {_plain("short"): 16}.get(r.fp % (1 << 64)))
    assert want[11] == 10 and want[14] == want[15] == 13


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
