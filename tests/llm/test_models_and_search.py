"""Similarity join and top-k search against brute force, and models on held-out texts.

All texts are made up; the marked words stand for insults.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellbooks.llm import bit_sliced, compression_toxicity, cross_entropy, jaccard_regions, labelled, line_crf
from wellbooks.llm.words import word_hashes


def grouped(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and root[i] != root[j]:
                old = root[i]
                root = [root[j] if r == old else r for r in root]
    ids = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return sorted((str(rows[i][0]), len(sets[i]), str(ids[root[i]] if sets[i] else rows[i][0])) for i in range(len(rows)))


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_similar_groups(spark, width, percent):
    rng = random.Random(percent)
    words = [f"w{i}" for i in range(200)]
    texts: list[str | None] = [None, "", "one", "One", "one two", " \n"]
    for copies in (1, 1, 2, 5, 80, 80):
        base = [rng.choice(words) for _ in range(rng.choice([8, 40, 90]))]
        for _ in range(copies):
            text = base[:]
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text))
    rows = [(None if i == 20 else i, t) for i, t in enumerate(texts)]
    rows += rows[:2] + rows[-2:]
    got = jaccard_regions.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == grouped(rows, width, percent)


def test_one_of_each_group_stays_even_if_ids_repeat(spark):
    rng = random.Random(9)
    a, b, c = (" ".join(f"w{rng.randrange(300)}" for _ in range(60)) for _ in range(3))
    # Id 5 stands for a copy of document 1 and for a text of its own, which must stay.
    rows = [(1, a), (5, a + " more"), (5, b), (6, b + " end"), (7, c), (7, c), (None, c + " x"), (8, None), (9, ""), (None, "alone in the world")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, root string")
    kept = jaccard_regions.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, a), (5, b), (7, c), (8, None), (9, ""), (None, "alone in the world")], key=str)


def test_regions_found_in_parts_link_the_same_documents(spark, monkeypatch):
    monkeypatch.setattr(jaccard_regions, "PART_ROWS", 40)
    rng = random.Random(3)
    base = [[f"w{rng.randrange(400)}" for _ in range(60)] for _ in range(12)]
    rows = [(i, " ".join(base[i % 12][:60 - i % 5] + [f"end{i}"] * (i % 3))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = jaccard_regions.similar_groups(docs, 5, 80).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == grouped(rows, 5, 80)
    join = jaccard_regions._Join(docs, 5, 80)
    join.regions(join.store(spark.createDataFrame([], "node long, root long")))
    assert not [name for name, table in join.steps.kept.items() if "first" in table.columns]  # the largest column is gone from the disk


def test_sketches_rule_out_long_texts_that_are_unlike(spark):
    rng = random.Random(4)
    text = [f"w{rng.randrange(9000)}" for _ in range(4090)]
    # The second is like the first, and its sketch is twice as large.
    texts = [text, text + [f"v{i}" for i in range(60)], [f"u{rng.randrange(9000)}" for _ in range(4090)]]
    join = jaccard_regions._Join(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), 5, 80)
    key = {r.doc_id: r.key for r in join.rows.collect()}
    pairs = spark.createDataFrame([(key[0], key[1]), (key[1], key[2]), (key[2], key[0])], "a long, b long")
    found = {(r.a, r.b): r for r in join.sketched(pairs).collect()}
    assert [found[key[i], key[j]].open for i, j in ((0, 1), (1, 2), (2, 0))] == [True, False, False]
    assert 0 < found[key[0], key[1]].least <= 60 / 4146


def test_long_words_that_swap_blocks_differ():
    x, y = b"x" * 64, b"y" * 64
    assert len({int(word_hashes(w)[0]) for w in (x + y + y + x, y + x + x + y, x + x + y + y, y + y + x + x)}) == 4
    assert word_hashes(b"short " + x * 3)[0] == word_hashes(b"short")[0]


def test_top_k(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (302, [math.nan] * 6), (303, [math.inf] * 6), (10, rows[3][1]), (3, rows[3][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", bit_sliced.quantised("embedding").alias("vector"))
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows if i < 300]
    got = [tuple(r) for r in bit_sliced.top_k(table, table.filter("vec_id in (0, 50, 100, 302)")).collect()]
    want = []
    for q, v in whole:
        if q in (0, 50, 100):
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q)[:5]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(got) == sorted(want)
    assert bit_sliced.top_k(table.limit(0), table.limit(0)).count() == 0


def test_top_k_of_repeated_queries_and_large_values(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1e7, 0.0]), (4, [-3.0, 1.0]), (9, [1.0, 0.0]), (9, [1.0, 0.0]), (8, [1.0, 0.0]), (8, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", bit_sliced.quantised("embedding").alias("vector"))
    got = sorted(map(tuple, bit_sliced.top_k(table, table.filter("vec_id > 7"), 2).collect()))
    best = [(1, 3, 65536 * 10**7), (2, 2, 65536 * 2)]
    assert got == sorted([(9, *b) for b in best] + [(8, *b) for b in best] + [(8, 1, 4, 65536 * 3), (8, 2, 1, -65536)])


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["ta", "ri", "mo", "len", "su", "ka"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def test_quality_of_unseen_texts():
    rng = random.Random(2)
    def text(good):
        lines = [" ".join(prose(rng, 9)) + "." for _ in range(rng.randint(1, 8))]
        return "\n".join(lines if good else [x.replace(" ", "### ") for x in lines])
    labels = np.array([i % 3 != 0 for i in range(400)], float)
    texts = [text(y) for y in labels]
    model = line_crf.train(texts[:200], labels[:200])
    scores = model.score([*texts[200:], "", "x " * 50_000])
    assert ((scores[:-2] >= 0.3) == labels[200:]).mean() > 0.97 and ((0 <= scores) & (scores <= 1)).all()


def test_toxicity_of_unseen_texts():
    rng = random.Random(4)
    def text(toxic):
        words = prose(rng, 120)
        for _ in range(4 if toxic else 0):
            words[rng.randrange(120)] = rng.choice(["zorgfel", "wixbrand", "quelmop"])
        return " ".join(words)
    labels = np.array([i % 4 == 0 for i in range(600)], float)
    texts = [text(y) for y in labels]
    model = compression_toxicity.train(texts[:400], labels[:400])
    scores = model.score([*texts[400:], ""])
    assert ((scores[:-1] >= 0.5) == labels[400:]).mean() > 0.95 and scores[-1] < 0.5


def test_scores_do_not_depend_on_the_size_of_the_sample(spark):
    rng = random.Random(8)
    # Labels say nothing about the texts, so every score should be near the share of label 1.
    rows = [(i, " ".join(prose(rng, 40)), int(i % 11 == 0)) for i in range(4400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts, toxic, share = labelled.labelled_sample(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), "toxic", 200)
    assert toxic.mean() == 0.5 and abs(share - 1 / 11) < 0.01
    for module in (compression_toxicity, line_crf):
        scores = module.train(texts, toxic, share).score([t for _, t, _ in rows[:1000]])
        assert abs(scores.mean() - share) < 0.05


def test_vocabulary_counts_travel_packed(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcdefgh") + str(rng.randrange(3000)) for _ in range(400)) for _ in range(50)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    target = docs.filter("doc_id % 3 = 0")
    far, near = (Counter(g for t in some for g in cross_entropy.grams(t).tolist()) for some in (texts, texts[::3]))
    rows = cross_entropy.vocabulary(docs, target).collect()
    assert {r.gram: (r.far, r.near) for r in rows} == {g: (n, near[g]) for g, n in far.items() if n > 1} and len(rows) == len({r.gram for r in rows})
    packed = cross_entropy.count_grams(docs)
    assert packed.count() <= 3 << cross_entropy.SHELF_BITS < len(far)


def test_cross_entropy_difference(spark):
    rng = random.Random(9)
    # Both kinds have the same words, in another order, and letters that are not Latin.
    phrases = [["дом стоит", "река течёт", "лес шумит"], ["стоит дом", "течёт река", "шумит лес"]]
    rows = [(i, " ".join([*(rng.choice(phrases[i % 2]) for _ in range(12)), *prose(rng, 4)])) for i in range(60)]
    rows += [(60, None), (61, ""), (None, rows[1][1]), (2, rows[2][1]), (62, "Neither KNOWS these")]
    good = {i for i in range(0, 40, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = docs.filter(F.col("doc_id").isin(*good))

    def parts(text):
        words = (text or "").lower().split()
        return Counter([(w,) for w in words] + list(zip(words, words[1:])))
    far, near = Counter(), Counter()
    for i, text in rows:
        far.update(parts(text))
        near.update(parts(text) if i in good else {})
    far = {g: n for g, n in far.items() if n > 1}
    size = {k: [sum(c[g] for g in far if len(g) == k) for c in (far, near)] for k in (1, 2)}

    def losses(i, text):
        own, out = parts(text), [0.0, 0.0]
        for g, n in own.items():
            all_far, all_near = size[len(g)]
            total = all_near + 0.5 * (1 + sum(len(x) == len(g) for x in far))
            counts = near[g] * (g in far) - n * (i in good), (far.get(g, 0) - n) * all_near / all_far
            out = [o + n * math.log2(total / (max(0, c) + 0.5)) for o, c in zip(out, counts)]
        return [o / max(1, own.total()) for o in out]

    for frequent in (0, 20, 1 << 20):
        got = cross_entropy.score_difference(docs, target, frequent).collect()
        key = lambda r: (str(r[0]), r[1], round(r[2], 6))
        want = [(i, len((t or "").split()), *losses(i, t)) for i, t in rows]
        for g, w in zip(sorted(map(tuple, got), key=key), sorted(want, key=key), strict=True):
            assert g[:2] == w[:2] and np.allclose(g[2:], (*w[2:], w[2] - w[3]))
    score = {r.doc_id: r.score for r in got}
    # Documents outside the target are told apart by their phrases alone.
    assert max(score[i] for i in range(40, 60, 2)) < 0 < min(score[i] for i in range(41, 60, 2)) and score[60] == score[61] == 0
