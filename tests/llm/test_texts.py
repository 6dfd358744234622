"""Operators on texts against plain Python, on rows made up for the tests.

The rows hold nulls, empty and very long texts, repeated rows, and a column that no
operator knows. Credentials and chat turns are invented.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wellbooks.llm import byte_bpe, chat_format, line_frequency, secret_ledger, source_mix

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string"


def made_texts() -> list[str | None]:
    rng = random.Random(7)
    pieces = ["token=abc123def", "secret=token:abcdef", "api_key: 'Zx9_long-value'", "AKIA" + "Q7" * 9, "0af3" * 8, "beef", "don't we'll '",
              "ñandú café", "  ", "\n\n", "\t", "12 345", "###", "　x", "the same line again\n", " ", "日本語"]
    texts = [" ".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(60)]
    return [None, "", " \n ", "PASSWORD = hunter2hunter2", "word " * 30_000, *texts, *texts[:5]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 9 else None, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0, "x") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows + rows[:3], SCHEMA).cache()


def test_secret_places(docs):
    rules = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    ledger = secret_ledger.scan_unseen(docs, None, secret_ledger.BASE_RULES)
    found = secret_ledger.secret_spans(docs, ledger, secret_ledger.BASE_RULES).select("doc_id", "spans").collect()
    want = [(str(r.doc_id), sorted((m.start(), k, kind, m.end()) for k, (kind, pattern, group, least) in enumerate(rules)
                                   for m in re.finditer(pattern, r.text or "") if len(m[group]) >= least)) for r in docs.collect()]
    assert sorted((str(r.doc_id), [tuple(s) for s in r.spans]) for r in found) == sorted(want)


def test_ledger_scans_only_new_pairs(spark, docs, tmp_path):
    path = str(tmp_path / "ledger")
    first = secret_ledger.update_ledger(docs, path).count()
    assert first == len({r.text or "" for r in docs.collect()}) * len(secret_ledger.RULES)
    assert secret_ledger.scan_unseen(docs, spark.read.parquet(path)).count() == 0
    newer = (*secret_ledger.RULES[1:], secret_ledger.Rule("assign", "x=y", version=2))
    again = secret_ledger.scan_unseen(docs, spark.read.parquet(path), newer)
    assert {r.rule for r in again.select("rule").distinct().collect()} == {"assign@2"}


def test_redacted_texts_hold_no_secret(docs):
    clean = secret_ledger.redact(docs, secret_ledger.scan_unseen(docs, None))
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.filter(F.col("text").rlike("AKIA[A-Z0-9]{16}|[0-9a-f]{24}|abc123def")).count() == 0
    assert clean.filter("doc_id = 3").first().text == "[secret]"


def test_very_many_secrets_in_one_text(spark):
    # Hexadecimal runs made up for the test, between characters of several bytes.
    runs = [f"{i:030x}" for i in range(100_000)]
    docs = spark.createDataFrame([(1, "é " + " ü ".join(runs) + " ö")], "doc_id long, text string")
    ledger = secret_ledger.scan_unseen(docs, None)
    spans = secret_ledger.secret_spans(docs, ledger).first().spans
    assert [(s.start, s.end) for s in spans] == [(2 + 33 * i, 32 + 33 * i) for i in range(100_000)]
    assert secret_ledger.redact(docs, ledger).first().text == "é " + " ü ".join(["[secret]"] * 100_000) + " ö"


def test_columns_named_like_the_results(spark):
    docs = spark.createDataFrame([(1, "AKIA" + "Q" * 16, "x", 5)], "doc_id long, text string, blob string, spans int")
    ledger = secret_ledger.scan_unseen(docs, None)
    assert [s.kind for s in secret_ledger.secret_spans(docs, ledger.union(ledger)).first().spans] == ["access"]
    assert tuple(secret_ledger.redact(docs, ledger).first()) == (1, "[secret]", "x", 5)


def test_private_keys_go_with_their_bodies(spark):
    # The keys are random characters made up for the test.
    rng = random.Random(6)
    body = ["".join(rng.choice("ABCXYZabcxyz0189+/") for _ in range(n)) for n in [64] * 400 + [22]]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    texts = ["\n".join([begin, *body, end]), "\r\n".join([begin, *body, end]), "\\n".join([begin, *body, end]), f"{begin}\n{head}" + "\n".join([*body, end]),
             "\n".join([begin, *body]), "\\n".join([begin, *body]), f"{begin}\n{head}" + "\n".join(body), " ".join([begin, *body[:-1]]), begin]
    rows = [(i, f"before\n{t}\nand after - it\n{t}\nthe end") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = secret_ledger.redact(docs, secret_ledger.scan_unseen(docs, None)).collect()
    assert {r.text for r in clean} == {"before\n[secret]\nand after - it\n[secret]\nthe end"}


def test_encoding_equals_the_library(docs):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    coder = byte_bpe.BytePairs.from_file(path)
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=coder.ranks, special_tokens={})
    rows = docs.select("doc_id", "text").collect()
    got = byte_bpe.encode_documents(docs, path).collect()
    assert sorted((str(r.doc_id), r.ids) for r in got) == sorted((str(r.doc_id), library.encode_ordinary(r.text or "")) for r in rows)
    digests = {(str(r.doc_id), r.decoded_sha256) for r in byte_bpe.round_trip(docs, path).collect()}
    assert digests == {(str(r.doc_id), hashlib.sha256((r.text or "").encode()).hexdigest()) for r in rows}


def test_pieces_of_random_characters():
    tiktoken = pytest.importorskip("tiktoken")
    coder = byte_bpe.BytePairs({bytes([b]): b for b in range(256)} | {b"ab": 256, b"abc": 257, b" a": 258, b"bc": 259})
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=coder.ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["".join(rng.choice("abcrel'  \n\t1²é,! 　\x1c\0") for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    texts += ["abc" * 300, " " * 500]
    for text, ids in zip(texts, coder.encode(texts)):
        assert ids == b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text)), text


def test_known_pieces_take_little_memory():
    coder = byte_bpe.BytePairs({bytes([b]): b for b in range(256)})
    for first in range(100_000, 800_000, 50_000):
        text = " ".join(map(str, range(first, first + 50_000)))
        assert coder.decode(*coder.encode([text])) == text.encode()
    assert sys.getsizeof(coder.known) + sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in coder.known.items()) < 80e6


def plain_measures(text: str) -> tuple:
    words = WORDS.findall(text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return len(words), sum(map(len, words)), sum(c in line_frequency.SYMBOLS for c in text), len(lines) - len(set(lines)), len(covered)


def test_measures(docs):
    got = line_frequency.judge(line_frequency.measure_documents(docs)).select("doc_id", *line_frequency.MEASURES).collect()
    assert sorted((str(r[0]), tuple(r)[1:]) for r in got) == sorted((str(r.doc_id), plain_measures(r.text or "")) for r in docs.collect())


def test_common_lines_go_and_copies_stay(spark):
    rng = random.Random(3)
    def prose(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    copied = "\n".join(prose(12) for _ in range(5))
    rows = [(i, prose(30) + "\nAll rights reserved 2020", "a") for i in range(40)]
    rows += [(100 + i, copied, "a") for i in range(60)]
    rows += [(200, "All rights reserved 1999\n" * 8 + prose(3), "a"), (201, "All rights reserved 1999", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_frequency.apply_rules(docs).collect()}
    assert set(kept) == {*range(40), *range(100, 160)}
    assert "reserved" not in kept[0] and kept[100] == copied


def test_pages_of_mostly_shared_lines_are_distinct(spark):
    rng = random.Random(5)
    def lines(n):
        return "\n".join(" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(10)) for _ in range(n))
    shared, copied, notice = lines(30), lines(6), "Terms and conditions apply to every order"
    rows = [(i, shared + "\n" + lines(10), "a") for i in range(40)]
    # A notice in unrelated pages stays common when one text with it is copied more often.
    rows += [(100 + i, lines(5) + "\n" + notice, "b") for i in range(25)]
    rows += [(200 + i, copied + "\n" + notice, "b") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_frequency.apply_rules(docs).collect()}
    assert set(kept) == {*range(100, 125), *range(200, 260)}
    assert kept[200] == copied and not any(notice in t for t in kept.values())


def test_near_copies_count_once(spark):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(2000)]
    base = [[rng.choice(words) for _ in range(12)] for _ in range(20)]
    rows = []
    for i in range(60):
        lines = [line[:] for line in base]
        for _ in range(rng.randint(0, 4)):
            lines[rng.randrange(20)][rng.randrange(12)] = rng.choice(words)
        rows.append((i, "\n".join(map(" ".join, lines)), "a"))
    kept = line_frequency.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(i, t) for i, t, _ in rows]


def test_lines_that_differ_in_numbers_are_one_line():
    *_, hashes, words, _, _ = line_frequency.measure("Page 1 of 3\nPage 2 of 3\nPage 2 of 3\nan own line\nPage 3 of 3")
    assert len(hashes) == len(set(hashes.tolist())) == 2 and words == [16, 3]


def test_mix(docs):
    rows = source_mix.mix_sources(docs).collect()
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len(WORDS.findall(r.text or ""))
    assert len(rows) == docs.count()
    assert sorted({(r.source_size) for r in rows}) == sorted(set(sizes.values()))
    # Words are shared by weight; a source stops at twice its size and the others take the rest.
    level, weights, open_sources, left = 0.0, dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (5, 2, 1, 5))), set(sizes), 1.5 * sum(sizes.values())
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 2 * sizes[s]}
        if not full:
            break
        left -= sum(2 * sizes[s] for s in full)
        open_sources -= full
    want = {sizes[s]: level * weights[s] if s in open_sources else 2.0 * sizes[s] for s in sizes}
    assert all(abs(r.target - want[r.source_size]) < 1e-6 * (1 + r.target) and r.taken in (0, r.size, 2 * r.size) for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_sources(docs).collect()))


def test_chats_read_back(spark):
    nasty = "<|end|><\\|turn|>x<|text|>\n$1 \\"
    rows = [(1, 0, "user", nasty), (1, 1, "assistant", nasty), (1, 2, "assistant", None), (2, None, None, "a"), (None, 0, "assistant", ""), (2, 5, "user", "b")]
    chats = chat_format.format_chats(chat_format.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    got = {r.conv_id: r for r in chats.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                              chat_format.masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", nasty), ("assistant", ""), ("assistant", nasty)] or \
        [tuple(t) for t in got[1].turns] == [("user", nasty), ("assistant", nasty), ("assistant", "")]
    assert got[1].loss == nasty and [tuple(t) for t in got[2].turns] == [("", "a"), ("user", "b")] and got[None].loss == ""


def test_fields_that_no_layout_needs_are_ignored(spark):
    # Records made up for the test.
    records = ['{"id":7,"conversations":[{"from":"human","value":"q","score":1},{"from":"gpt","value":"a"}]}', '{"response":"a","prompt":"q","meta":{"x":[1]}}',
               '{"system":"s","instruction":"q","input":"","output":"a","tags":["x"]}']
    turns = chat_format.canonical_turns(spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")).orderBy("conv_id", "turn").collect()
    assert [(r.role, r.text) for r in turns] == [("user", "q"), ("assistant", "a")] * 2 + [("system", "s"), ("user", "q"), ("assistant", "a")]
    rows = spark.createDataFrame([(1, 0, "user", "q", "en", "x")], "conv_id long, turn long, role string, text string, lang string, body string")
    assert chat_format.format_chats(chat_format.canonical_turns(rows)).first().formatted == "<|turn|>user<|text|>q<|end|>"


def test_layouts_by_fingerprint(spark):
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}', '{"response":"a","prompt":"q"}',
               '{"instruction":"q","input":"","output":"a"}', '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}']
    table = spark.createDataFrame(list(enumerate([*records, None, "{bad"])), "conv_id long, record string")
    turns = chat_format.canonical_turns(table).orderBy("conv_id", "turn").collect()
    assert [(r.role, r.text) for r in turns[:8]] == [("user", "q"), ("assistant", "a")] * 4
    assert [r.text for r in turns[8:]] == [None, "{bad"]
