"""Finding secrets with a ledger of the texts that were scanned before.

A text is addressed by its SHA-256, whatever path or version it comes from. The ledger
has one row per scanned text and rule version with the places found. A run looks up which
pairs of text and rule version the ledger lacks, scans one copy of each such text for just
those rules, adds the findings, and joins them back to every path that holds the text.
Raising a rule's version scans all texts again for that rule alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.llm.sieve import sieve, sift, sift_out
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import short_lived_shuffles


@dataclass(frozen=True)
class Rule:
    """A pattern; ``least`` is the length that its ``group`` needs, in code points.

    """
    kind: str
    pattern: str
    version: int = 1
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGNMENT = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                  group=2, least=6)
# A run shorter than the least length holds no longer match, so these two state it in the pattern.
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]{16,}")
HEX_RUN = Rule("hex", r"[0-9a-f]{24,}")
BASE_RULES = (ASSIGNMENT, ACCESS_KEY, HEX_RUN)
# A key reaches to its END line. Without one it reaches over the lines that hold nothing but
# key material, and over long runs of it if line ends were lost; line ends may be escaped.
PRIVATE_KEY = Rule("private_key", (
    r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----"
    r"(?:[^-]*+(?:-{1,4}+[^-]++)*+-----END \1-----"
    r"|(?:(?:\s|\\[rn])++(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]{40,}+|[A-Za-z0-9+/=]++(?=[\t ]*(?:\\[rn]|[\r\n]|\z))))*+)"),
    version=2)
RULES = BASE_RULES + (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    PRIVATE_KEY,
)
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


# Running values are carried over blocks of this many, so that no long list is copied for each of its entries.
BLOCK = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values`` (not negative), all up to it joined by ``join``: running sums or maxima."""
    def scan(block: Column) -> Column:
        return F.aggregate(block, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(join(F.element_at(done, -1), x))))

    starts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda i: scan(F.slice(values, i + 1, F.lit(BLOCK))))
    return _bound(blocks, lambda local: _bound(
        scan(F.transform(local, lambda x: F.element_at(x, -1))),
        lambda before: F.flatten(F.transform(local, lambda x, i: F.transform(F.slice(x, F.lit(2), F.lit(BLOCK)), lambda v: join(before[i], v))))))


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Places of the rule's matches: leftmost first, not overlapping, in code points.

    The texts between the matches and the matches themselves, in turn, make up the whole
    text, so the running sum of their lengths gives the starts. The time grows with the text.
    """
    def lengths(parts: Column) -> Column:
        return F.transform(parts, F.char_length)

    pattern = F.lit(rule.pattern)
    sizes = F.struct(lengths(F.split(text, rule.pattern, -1)).alias("gaps"), lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("found"),
                     lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("measured"))

    def spans(m: Column) -> Column:
        steps = F.zip_with(F.slice(m["gaps"], F.lit(1), F.size(m["found"])), F.concat(F.array(F.lit(0)), m["found"]),
                           lambda gap, before: gap + before)
        ends = F.arrays_zip(_bound(F.filter(steps, lambda x: x.isNotNull()), lambda x: _running(x, lambda a, b: a + b)).alias("at"),
                            m["found"].alias("size"), m["measured"].alias("measured"))
        return F.transform(F.filter(ends, lambda x: x["measured"] >= rule.least), lambda x: F.struct(
            x["at"].alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), (x["at"] + x["size"]).alias("end")))

    return F.when(text.rlike(rule.pattern), _bound(sizes, spans)).otherwise(F.array().cast(SPANS))


def blob_address(text: Column) -> Column:
    """SHA-256 of the text; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_unseen(docs: DataFrame, ledger: DataFrame | None, rules=RULES) -> DataFrame:
    """Findings (blob, rule, spans) for the pairs of text and rule version not in ``ledger``."""
    held = docs.select(blob_address(F.col("text")).alias("blob"), "doc_id").groupBy("blob").agg(F.min("doc_id").alias("holder"))
    pairs = held.withColumn("rule", F.explode(F.array(*[F.lit(r.key) for r in rules])))
    if ledger is not None:
        pairs = pairs.join(ledger.select("blob", "rule"), ["blob", "rule"], "left_anti")
    todo = pairs.groupBy("blob").agg(F.first("holder").alias("holder"), F.collect_set("rule").alias("rules"))
    texts = docs.select(blob_address(F.col("text")).alias("_blob"), F.col("doc_id").alias("_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:  # known texts are not moved
        texts = sift(texts, F.col("_blob"), sieve(F.col("blob"), todo))
    # A text of many copies is taken from one of them, so no address gathers many rows.
    one = texts.join(todo, (F.col("_blob") == F.col("blob")) & F.col("_id").eqNullSafe(F.col("holder")))
    found = [F.when(F.array_contains("rules", r.key), F.struct(F.lit(r.key).alias("rule"), find_spans(F.col("text"), r, i).alias("spans")))
             for i, r in enumerate(rules)]
    return (one.select("blob", F.explode(F.array_compact(F.array(*found))).alias("f")).select("blob", "f.rule", "f.spans")
            .dropDuplicates(["blob", "rule"]))


def update_ledger(docs: DataFrame, path: str, rules=RULES) -> DataFrame:
    """Scan what the ledger table at ``path`` lacks, append it there, and return the ledger.

    A missing table counts as an empty ledger. The append is one Parquet commit: after a
    failure the same call scans the missing pairs again.
    """
    spark = docs.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    with short_lived_shuffles(spark):
        scan_unseen(docs, spark.read.parquet(path) if exists else None, rules).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _current(ledger: DataFrame, rules) -> DataFrame:
    """blob and spans, in order of start, then rule, of texts in which the rules found something. Two runs
    at a time may both have scanned a text; one finding counts."""
    found = ledger.filter(F.col("rule").isin([r.key for r in rules]) & (F.size("spans") > 0)).select(
        F.col("blob").alias("_blob"), "rule", F.col("spans").alias("_spans"))
    return found.dropDuplicates(["_blob", "rule"]).groupBy("_blob").agg(F.array_sort(F.flatten(F.collect_list("_spans"))).alias("_spans"))


def secret_spans(docs: DataFrame, ledger: DataFrame, rules=RULES) -> DataFrame:
    """Every row of ``docs`` with blob, its text's address, in the place of text, and all spans of the
    current rules in order of start, then rule. Columns of ``docs`` with these two names are left out."""
    paths = docs.select(*[c for c in docs.columns if c not in ("text", "blob", "spans")], blob_address(docs["text"]).alias("blob"))
    return (paths.join(_current(ledger, rules), F.col("blob") == F.col("_blob"), "left")
            .withColumn("spans", F.coalesce("_spans", F.array().cast(SPANS))).drop("_blob", "_spans"))


def _marked(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in the place of each span that reaches beyond those before it."""
    ends = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    parts = F.struct(F.split(text, "").alias("chars"), spans.alias("spans"), F.concat(F.array(F.lit(0)), ends).alias("done"))

    def joined(p: Column) -> Column:
        def gap(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(p["chars"], start + 1, F.greatest(end - start, F.lit(0))), "")

        places = F.filter(F.transform(p["spans"], lambda s, i: F.struct(p["done"][i].alias("done"), s["start"].alias("start"), s["end"].alias("end"))),
                          lambda x: x["end"] > x["done"])
        rest = gap(F.element_at(p["done"], -1), F.size(p["chars"]))
        return F.array_join(F.concat(F.transform(places, lambda x: gap(x["done"], x["start"])), F.array(rest)), mark)

    return _bound(parts, joined)


def redact(docs: DataFrame, ledger: DataFrame, mark: str = "[secret]", rules=RULES) -> DataFrame:
    """``docs`` with every found secret in its text replaced by ``mark``. Texts without any are not moved."""
    found = _current(ledger, rules)
    keyed, bitmap = docs.withColumn("_address", blob_address(docs["text"])), sieve(F.col("_blob"), found)
    clean = (sift(keyed, F.col("_address"), bitmap).join(found, F.col("_address") == F.col("_blob"), "left")
             .withColumn("text", F.when(F.col("_spans").isNotNull(), _marked(F.col("text"), F.col("_spans"), mark)).otherwise(F.col("text"))))
    return sift_out(keyed, F.col("_address"), bitmap).select(*docs.columns).union(clean.select(*docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: counts by kind, all places, and a digest of the places found by the
    base rules. Texts in the ``ledger`` folder of earlier runs are not scanned again; without one all are."""
    docs = table_scan(spark, data_dir, "documents", ["doc_id", "text"])
    found = secret_spans(docs, update_ledger(docs, ledger or fresh_run_dir(spark, "secret_ledger")))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))

    def count(rule: Rule) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}")

    return found.select("doc_id", *map(count, BASE_RULES), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
