"""Exact Jaccard similarity join of documents in a metric space.

One minus the Jaccard similarity of two shingle sets is a metric. Pivots cut the space into
regions, documents near a boundary go to every region a partner may lie in, and regions are
joined on their own.

* Unrelated documents are all at distance 1 from each other, so documents cannot be the
  first pivots. Single shingles are: a set is nearer to ``{s}`` than to other pivots if it
  holds s, and its first shingles in an agreed order are the pivots that a partner within
  the radius must share one of. Shingles that recur come last in that order, so regions
  stay small unless their documents are alike.
* Close copies meet before that: sets with the same smallest shingle under one of a few
  orders are compared with the most typical set among them. Regions whose sets these links
  already connect need no look at all, however many copies they hold.
* In each region the document whose shingles most others hold is the next pivot. All others
  are compared with it. Documents within the radius are linked; two of them need no further
  look, being in one component already.
* The documents left over form smaller regions and take a new pivot in turn. Once few are
  left, or a pivot finds nobody, they are compared with the rest of the region, as far as
  sizes, shared shingles and the triangle inequality (their distances to the pivot differ
  by no more than the radius) allow a link.

Texts are compared only if small sketches leave a link possible. A sketch has one bit per
class of shingles, telling whether their number is odd, so each bit in which two sketches
differ is a shingle that only one set has. That gives a least distance, exact as a bound,
and the triangle inequality works on such bounds as it does on distances. Large sets have
larger sketches, as in a small one so many shingles would leave no trace of being unlike.

Regions are found in parts, one after the other, so that the disk holds the shuffled
shingles of one part only.

Equal sets are one node throughout, however many documents have them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.llm.components import connected_components
from wellbooks.llm.sieve import sieve, sift, sift_out
from wellbooks.llm.words import shingles
from wellbooks.llm.workers import in_pieces, share_library
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import Steps, store_step

# Regions with more left-over documents than this take another pivot.
LEAF = 64
ORDER_BITS = 24
# Bits of the smallest sketch.
SKETCH_BITS = 512
# Regions are found in up to PARTS parts of PART_ROWS first shingles or more.
PARTS = 8
PART_ROWS = 1 << 25
# Factors that put shingles in another order each, to let close copies meet.
ORDERS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _set_key(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def _texts(batch: pd.DataFrame) -> list[bytes]:
    return [t.encode() if isinstance(t, str) else b"" for t in batch["text"]]


def _recurring(docs: DataFrame, width: int) -> np.ndarray:
    """Bitmap over the leading bits of shingles that different sets of one batch share.

    It only decides in which order shingles are looked at, so what it misses costs time."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, twice = set(), np.zeros(1 << ORDER_BITS - 3, np.uint8)
        for batch in in_pieces(batches, "text", chars=1 << 23):
            sets = []
            for text in _texts(batch):
                found = shingles(text, width)
                if (key := _set_key(found)) not in seen:
                    seen.add(key)
                    sets.append(found)
            every = np.sort(np.concatenate([np.zeros(0, np.uint64), *sets]))
            again = np.unique(every[1:][every[1:] == every[:-1]] >> np.uint64(64 - ORDER_BITS)).astype(np.int64)
            np.bitwise_or.at(twice, again >> 3, (1 << (again & 7)).astype(np.uint8))
        words = twice.view("<i8")
        at = np.flatnonzero(words)
        yield pd.DataFrame({"word": at, "bits": words[at]})

    rows = (docs.select("text").mapInPandas(find, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
            .toPandas())  # at most 2^18 rows
    words = np.zeros(1 << ORDER_BITS - 6, np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)


def _first_shingles(found: np.ndarray, last: np.ndarray, percent: int) -> np.ndarray:
    """As many shingles, in the agreed order, as a set can hold beyond what a partner shares, and one more."""
    n = found.size
    common = last[(found >> np.uint64(64 - ORDER_BITS)).astype(np.int64)]
    return np.concatenate([found[~common], found[common]])[:n - -(-percent * n // 100) + 1]


def _sketch(found: np.ndarray) -> np.ndarray:
    """Whether the number of shingles in each class is odd, in 64-bit words. The number of classes
    is a power of two, ``SKETCH_BITS`` at least and no less than the number of shingles."""
    bits = max(SKETCH_BITS, 1 << (found.size - 1).bit_length())
    odd = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _folded(sketch: Column, words: Column) -> Column:
    """The sketch of the same set with only so many words, to be compared with a smaller one."""
    return F.transform(F.sequence(F.lit(0), words - 1), lambda i: F.aggregate(
        F.sequence(i, F.size(sketch) - 1, words), F.lit(0).cast("long"), lambda odd, j: odd.bitwiseXOR(F.get(sketch, j))))


def _typical(found: np.ndarray, last: np.ndarray) -> float:
    """The share of shingles that recur in other sets."""
    return float(last[(found >> np.uint64(64 - ORDER_BITS)).astype(np.int64)].mean())


def shingle_nodes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """row_id, doc_id, set key, set size n, first shingles, smallest shingle in each of
    ``ORDERS``, sketch and share of recurring shingles of every row."""
    last = docs.sparkSession.sparkContext.broadcast(np.packbits(_recurring(docs, width)))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        order = np.unpackbits(last.value).view(bool)
        for batch in in_pieces(batches, "text"):
            sets = [shingles(t, width) for t in _texts(batch)]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "row_id": batch["row_id"], "key": [_set_key(s) for s in sets], "n": [s.size for s in sets],
                "first": [_first_shingles(s, order, percent).view(np.int64) if s.size else [] for s in sets],
                "least": [np.unique([(s * f).min() for f in ORDERS]).view(np.int64) if s.size else [] for s in sets],
                "sketch": [_sketch(s) if s.size else [] for s in sets],
                "typical": [_typical(s, order) if s.size else 0.0 for s in sets]})

    return docs.select("doc_id", _row_id().alias("row_id"), "text").mapInPandas(
        find, "doc_id long, row_id long, key long, n long, first array<long>, least array<long>, sketch array<long>, typical double")


def _row_id() -> Column:
    return F.xxhash64("doc_id", "text")


def _similarity(pairs: DataFrame, width: int) -> DataFrame:
    """a, b, common shingles i and sum of set sizes t of pairs with both texts.

    Texts travel, not their shingles: they compress, and hashes do not."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_pieces(batches, "a_text", "b_text", chars=1 << 22):
            texts = dict(zip(batch["a_row"], batch["a_text"])) | dict(zip(batch["b_row"], batch["b_text"]))
            sets = {row: shingles(text.encode(), width) for row, text in texts.items()}
            x, y = [sets[row] for row in batch["a_row"]], [sets[row] for row in batch["b_row"]]
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "t": [p.size + q.size for p, q in zip(x, y)],
                                "i": [np.intersect1d(p, q, assume_unique=True).size for p, q in zip(x, y)]})

    return pairs.mapInPandas(compare, "a long, b long, t long, i long")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two rows of one region can be a link whose first common shingle is the region's:
    what comes before it in one set is not in the other."""
    most = F.least(F.expr(f"{a}.n - {a}.place"), F.expr(f"{b}.n - {b}.place"))
    return 100 * most >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n") - most)


class _Join:
    """Tables of one run, each stored in the run folder before the next step reads it."""

    def __init__(self, docs: DataFrame, width: int, percent: int):
        share_library(docs.sparkSession)
        self.docs, self.width, self.percent = docs, width, percent
        self.steps = Steps(docs.sparkSession, "jaccard_regions")
        self.store, self.folder = self.steps.keep, self.steps.folder
        nodes = self.store(shingle_nodes(docs, width, percent))
        self.rows = self.store(nodes.select("doc_id", "row_id", "n", "key"))
        self.sets = self.store(self.distinct_sets(nodes))
        self.steps.drop_since(0, self.rows, self.sets)

    def distinct_sets(self, nodes: DataFrame) -> DataFrame:
        """One row per set that holds a shingle. Only sets that may recur are shuffled."""
        full = nodes.filter("n > 0").select("key", "row_id", "n", "first", "least", "sketch", "typical")
        again = sieve(F.col("key"), full.groupBy("key").agg(F.count("*").alias("rows")).filter("rows > 1"))
        one = F.min(F.struct(*full.columns[1:])).alias("one")
        return sift(full, F.col("key"), again).groupBy("key").agg(one).select("key", "one.*").union(sift_out(full, F.col("key"), again))

    def close_copies(self) -> DataFrame:
        """Pairs (a, b) of a set and the most typical of those that share a smallest shingle with it."""
        rows = self.sets.select("key", "row_id", "n", "typical", F.explode("least").alias("least"))
        pivots = rows.groupBy("least").agg(
            F.max_by(F.struct("key", "row_id", "n"), F.struct("typical", "key")).alias("p"), F.count("*").alias("size"),
        ).filter("size > 1").select("least", "p.*")
        pairs = rows.alias("x").join(pivots.alias("y"), "least").filter(
            (F.col("x.key") != F.col("y.key")) & (100 * F.least("x.n", "y.n") >= self.percent * F.greatest("x.n", "y.n")))
        return self.measured(pairs.select(F.col("x.key").alias("a"), F.col("y.key").alias("b"), F.col("x.row_id").alias("a_row"),
                                          F.col("y.row_id").alias("b_row")).distinct()).filter("linked").select("a", "b")

    def regions(self, roots: DataFrame) -> DataFrame:
        """region, key, n, root, place and weight for every first shingle that sets of two
        components or more have. ``roots`` holds the sets connected so far; others are their own root."""
        sets = self.store(self.sets.select("key", "row_id", "n", "first").join(roots.toDF("key", "root"), "key", "left"))
        self.sets = self.store(self.sets.select("key", "n", "sketch"))
        self.steps.drop_since(0, self.rows, self.sets, roots, sets)
        parts = min(PARTS, 1 + (sets.agg(F.sum(F.size("first"))).first()[0] or 0) // PART_ROWS)
        held = functools.reduce(DataFrame.union, [self.regions_of(sets, part, parts) for part in range(parts)])
        weight = held.groupBy("key").agg((F.sum("size") / F.first("n")).alias("weight"))
        found = self.store(held.drop("size").join(weight, "key"))
        self.steps.drop_since(0, self.rows, self.sets, roots, found)
        return found

    def regions_of(self, sets: DataFrame, part: int, parts: int) -> DataFrame:
        """The rows of one part of the regions, with the region's size in the place of a weight."""
        mark = self.steps.mark()
        rows = sets.select("key", "row_id", "n", "root", F.posexplode("first").alias("place", "region")).filter(
            F.pmod("region", F.lit(parts)) == part)
        shared = rows.groupBy("region").agg(F.count_if(F.col("root").isNull()).alias("single"), F.min("root").alias("low"),
                                            F.max("root").alias("high")).filter("single > 1 or single = 1 and low is not null or low < high")
        rows = rows.withColumn("root", F.coalesce("root", "key"))
        near = self.store(sift(rows, F.col("region"), sieve(F.col("region"), shared)))
        # Most regions hold two sets that share a phrase; sizes tell that they are no link.
        most = F.min(F.col("n") - F.col("place"))
        sizes = near.groupBy("region").agg(F.count("*").alias("size"), most.alias("most"), F.sum("n").alias("total"),
                                           F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").filter(
            (F.col("size") > 2) | (F.col("size") == 2) & (100 * F.col("most") >= self.percent * (F.col("total") - F.col("most"))))
        held = self.store(near.join(sizes.select("region", "size"), "region"))
        self.steps.drop_since(mark, held)
        return held

    def sketched(self, pairs: DataFrame) -> DataFrame:
        """Add ``least``, a bound that the distance of the pair does not fall below."""
        pairs = self.store(pairs)
        keys = pairs.select(F.explode(F.array("a", "b")).alias("key"))
        sketches = self.store(sift(self.sets.select("key", "n", "sketch"), F.col("key"), sieve(F.col("key"), keys)))
        both = (pairs.join(sketches.toDF("a", "a_n", "a_sketch"), "a").join(sketches.toDF("b", "b_n", "b_sketch"), "b"))
        words = F.least(F.size("a_sketch"), F.size("b_sketch"))
        odd = F.aggregate(F.zip_with(_folded(F.col("a_sketch"), words), _folded(F.col("b_sketch"), words),
                                     lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
        return both.select(*pairs.columns, (F.col("a_n") + F.col("b_n")).alias("t"), odd.alias("odd")).select(
            *pairs.columns, (2 * F.col("odd") / (F.col("t") + F.col("odd"))).alias("least"),
            (100 * (F.col("t") - F.col("odd")) >= self.percent * (F.col("t") + F.col("odd"))).alias("open"))

    def measured(self, pairs: DataFrame) -> DataFrame:
        """Whether each pair (a, b, with row ids a_row and b_row) is linked, and the bounds
        ``distance`` and ``most`` of its distance, which are equal where texts were compared."""
        mark = self.steps.mark()
        bounds = self.store(self.sketched(pairs))
        far = bounds.filter("not open").select("a", "b", F.lit(False).alias("linked"), F.col("least").alias("distance"), F.lit(1.0).alias("most"))
        pairs = bounds.filter("open").drop("least", "open")
        rows = pairs.select(F.explode(F.array("a_row", "b_row")).alias("row_id")).distinct()
        texts = self.docs.select(_row_id().alias("row_id"), "text")
        texts = self.store(sift(texts, F.col("row_id"), sieve(F.col("row_id"), rows)).join(rows, "row_id").dropDuplicates(["row_id"]))
        both = _similarity(pairs.join(texts.toDF("a_row", "a_text"), "a_row").join(texts.toDF("b_row", "b_text"), "b_row"), self.width)
        distance = 1 - F.col("i") / (F.col("t") - F.col("i"))
        near = both.select("a", "b", (100 * F.col("i") >= self.percent * (F.col("t") - F.col("i"))).alias("linked"),
                           distance.alias("distance"), distance.alias("most"))
        found = self.store(near.union(far))
        self.steps.drop_since(mark, found)
        return found

    def _pairs(self, x: DataFrame, y: DataFrame, within: bool = False) -> DataFrame:
        """Pairs of two sides of the same regions that may be linked; ``within`` one side, each once."""
        radius = 1 - self.percent / 100 + 1e-9
        apart = F.greatest(F.col("x.distance") - F.col("y.most"), F.col("y.distance") - F.col("x.most")) > radius
        return (x.alias("x").join(y.alias("y"), "region")
                .filter((F.col("x.key") < F.col("y.key") if within else F.col("x.key") != F.col("y.key")) & (F.col("x.root") != F.col("y.root"))
                        & _may_link("x", "y", self.percent) & ~F.coalesce(apart, F.lit(False)))
                .select(F.col("x.key").alias("a"), F.col("y.key").alias("b"), F.col("x.row_id").alias("a_row"),
                        F.col("y.row_id").alias("b_row")).distinct())

    def links(self) -> DataFrame:
        """Pairs (a, b) of set keys that connect every component."""
        roots = self.store(connected_components(self.close_copies(), f"{self.folder}/copies"))
        unknown = {"distance": F.lit(None).cast("double"), "most": F.lit(None).cast("double")}
        left = self.regions(roots)
        links, open_pairs = roots.toDF("a", "b"), []
        while True:
            pivot = F.max_by(F.struct("key", "row_id", "n", "root", "place"), F.struct("weight", "key"))
            pivots = left.groupBy("region").agg(pivot.alias("p")).select("region", "p.*")
            found = self.measured(self._pairs(left.withColumns(unknown), pivots.withColumns(unknown)))
            new = found.filter("linked").select("a", "b")
            links = links.union(new)
            around = left.join(pivots.select("region", F.col("key").alias("pivot"), F.col("root").alias("pivot_root")), "region").join(
                found.select(F.col("a").alias("key"), F.col("b").alias("pivot"), "linked", "distance", "most"), ["key", "pivot"], "left")
            around = self.store(around.filter("key <> pivot").withColumn("linked", F.expr("root = pivot_root or coalesce(linked, false)")))
            inside, outside = around.filter("linked"), around.filter("not linked")
            open_pairs.append(self._pairs(outside, inside))
            many = outside.groupBy("region").agg(F.count("*").alias("_size")).filter(F.col("_size") > LEAF).select("region")
            if new.isEmpty() or many.isEmpty():
                open_pairs.append(self._pairs(outside, outside, within=True))
                break
            open_pairs.append(self._pairs(rest := outside.join(many, "region", "left_anti"), rest, within=True))
            left = self.store(outside.join(many, "region", "left_semi").drop("pivot", "pivot_root", "linked", "distance", "most"))
        # Only pairs whose documents are not connected yet are worth a comparison.
        roots = self.store(connected_components(links, f"{self.folder}/stars"))
        pairs = functools.reduce(DataFrame.union, open_pairs).distinct()
        for side in "ab":
            pairs = pairs.join(roots.toDF(side, f"{side}_root"), side, "left")
        pairs = pairs.filter("coalesce(a_root, a) <> coalesce(b_root, b)").select("a", "b", "a_row", "b_row")
        return roots.toDF("a", "b").union(self.measured(pairs).filter("linked").select("a", "b"))

    def groups(self) -> DataFrame:
        roots = connected_components(self.links(), f"{self.folder}/all").withColumnRenamed("node", "key")
        rows = self.store(self.rows.join(roots, "key", "left")
                          .withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "key"))))
        self.steps.drop_since(0, rows)
        least = rows.filter("n > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
        return rows.join(least, "root", "left").select(
            "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
            "row_id", "root")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id; row_id, which
    equal rows share, and root, which tells components apart even if ids repeat (null without words).

    Two documents are linked when their sets of ``width``-word shingles share ``percent`` or
    more of their union. component_id is the smallest doc_id that links reach. A text of
    fewer words is one shingle. Null and empty texts have none, and are their own component.
    Repeated rows have equal results; null ids stay null unless their component has another.
    """
    return _Join(docs.select("doc_id", "text"), width, percent).groups()


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest id; columns as in ``docs``.

    Documents are told apart by id and text, so a text whose id also stands for another one is judged on
    its own. Rows without an id come last in their group. Of equal rows one stays; texts without words
    are similar to none. Most rows are known to stay from a small bitmap and are not shuffled.
    """
    groups = similar_groups(docs, width, percent)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    folder = fresh_run_dir(docs.sparkSession, "keep_one")
    rows = store_step(groups.select("doc_id", "row_id", "root"), f"{folder}/groups")
    first = rows.filter("root IS NOT NULL").groupBy("root").agg(F.min(order)["row_id"].alias("first"))
    gone = store_step(rows.join(first, "root").filter("row_id <> first").select("row_id").distinct(), f"{folder}/gone")
    twice = rows.groupBy("row_id").agg(F.count("*").alias("n")).filter("n > 1").select("row_id")
    keyed = docs.withColumn("_row_id", _row_id())
    bitmap = sieve(F.col("row_id"), gone.union(twice))
    judged = sift(keyed, F.col("_row_id"), bitmap).join(gone, F.col("_row_id") == F.col("row_id"), "left_anti").dropDuplicates(["_row_id"])
    return sift_out(keyed, F.col("_row_id"), bitmap).union(judged).select(*docs.columns)


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are alike to 85 % or more."""
    return similar_groups(table_scan(spark, data_dir, "documents", ["doc_id", "text"]), width=4, percent=85).select("doc_id", "n_shingles", "component_id")
