"""The tree of shared beginnings against one built from the texts themselves."""

from __future__ import annotations

import random
from hashlib import sha256

from wellbooks.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, digest string"


def _plain(turns, branches):
    """Nodes from lists of rebuilt turns."""
    own = {}
    for c, _, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own.setdefault(c, []).append((role or "", text or ""))
    built = {c: own.get(b, [])[:h] + own.get(c, [])[h:] for c, b, h in branches}
    members = {}
    for c, path in built.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        kids = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode().split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(ids) if len(built[c]) == len(path))
        rows.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(kids), len(leaves), saved,
                     sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _made_up_turns():
    """Chat turns made up for the test, with few distinct texts so that beginnings are shared."""
    rng = random.Random(6)
    turns = []
    for c in range(60):
        texts = [rng.choice(["hello you", "what is\x0bit", "", None, "a b c"]) for _ in range(rng.choice([0, 1, 2, 3, 5, 8]))]
        turns += [(c, None if i == 0 and c % 7 == 0 else i, rng.choice(["user", None]) if i % 2 else "assistant", t) for i, t in enumerate(texts)]
    turns += [(100, i, "user", f"turn {i}") for i in range(300)]
    return turns


def test_branches_equal_a_tree_of_texts(spark):
    turns = _made_up_turns()
    branches = [(c, c - c % 5, c % 4) for c in range(60)] + [(100, 100, 0), (101, 100, 200), (102, 999, 2), (103, 100, 1000)]
    got = prefix_trie(spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA),
                      spark.createDataFrame(branches, "conv_id long, base_id long, head int"))
    assert sorted(map(tuple, got.collect()), key=str) == _plain(turns, branches)


def test_stored_conversations_as_they_are(spark):
    turns = [t for t in _made_up_turns() if t[0] < 30]
    got = prefix_trie(spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == _plain(turns, [(c, c, 0) for c in {t[0] for t in turns}])


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
