"""The tree of shared beginnings of conversations that branch off each other.

A branch starts with the first turns of a base conversation and goes on with its own later
turns. Its texts are never put together. Every stored turn is known by a digest, and the
fingerprint of turns t1 ... tn is the sum of digest(ti) * B^i modulo several primes. Such
fingerprints compose: that of a branch is the base's over the head plus the own one over the
rest, moved by a power of B to its new place. So running sums over the stored turns give the
fingerprint of every beginning of every branch.

Equal fingerprints make a node of the tree. Members of a node must also agree in the digest of
their last stored turn. As this holds on every level, their whole beginnings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellbooks.llm.words import WORD
from wellbooks.llm.workers import share_library
from wellbooks.operators.sequence import sequence_context
from wellbooks.session import fresh_run_dir
from wellbooks.sources.sinks import store_step

# Four primes below 2^31, so that products fit a long; together about 2^124 fingerprints.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
BASE = 1_000_003
NODE = ["depth", *[f"f{i}" for i in range(len(PRIMES))]]
PARENT = [f"p{i}" for i in range(len(PRIMES))]
NO_ENDS = sha256(b"").hexdigest()


def _power(exponent: Column, prime: int) -> Column:
    """BASE to the ``exponent``, which may be negative, modulo ``prime``: a product of one looked-up power per byte."""
    e = F.pmod(exponent, F.lit(prime - 1))
    tables = [F.array(*[F.lit(pow(BASE, d << 8 * i, prime)).cast("long") for d in range(256)]) for i in range(4)]
    parts = [F.get(t, F.shiftright(e, 8 * i).bitwiseAND(F.lit(255)).cast("int")) for i, t in enumerate(tables)]
    return reduce(lambda a, b: F.pmod(a * b, F.lit(prime)), parts)


def _term(digest: str, place: Column, i: int) -> Column:
    """What a turn adds to the i-th part of a fingerprint at ``place``; each part reads its own bytes of the digest."""
    value = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    return F.pmod(F.pmod(value, F.lit(PRIMES[i])) * _power(place, PRIMES[i]), F.lit(PRIMES[i]))


def turn_sums(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 1), digest and words of every stored turn, with the fingerprint s0, s1, ...
    of the conversation up to it. Null turn numbers come first, equal ones are ordered by digest."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    stored = turns.select("conv_id", "turn", F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256).alias("digest"),
                          F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), F.lit(1).cast("long").alias("one"))
    placed = sequence_context(stored, "conv_id", ["turn", "digest"], running_sums=["one"]).select(
        "conv_id", F.col("cum_one").alias("place"), "digest", "words")
    terms = placed.withColumns({f"t{i}": _term("digest", F.col("place"), i) for i in range(len(PRIMES))})
    summed = sequence_context(terms, "conv_id", ["place"], running_sums=[f"t{i}" for i in range(len(PRIMES))])
    return summed.select("conv_id", "place", "digest", "words",
                         *[F.pmod(F.col(f"cum_t{i}"), F.lit(p)).alias(f"s{i}") for i, p in enumerate(PRIMES)])


def beginnings(sums: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per branch and depth from 0 on: conv_id, the fingerprint up to there, digest and words of
    the last turn, and whether the branch ends there."""
    parts = range(len(PRIMES))
    heads = (branches.join(sums.withColumnRenamed("conv_id", "base_id"), "base_id").filter("place <= head")
             .select("conv_id", F.col("place").alias("depth"), *[F.col(f"s{i}").alias(f"f{i}") for i in parts], "digest", "words"))
    joint = heads.groupBy("conv_id").agg(F.max(F.struct("depth", *[f"f{i}" for i in parts])).alias("j"))
    left_out = sums.select("conv_id", F.col("place").alias("head"), *[F.col(f"s{i}").alias(f"o{i}") for i in parts])
    sizes = sums.groupBy("conv_id").agg(F.max("place").alias("size"))
    zero = F.lit(0).cast("long")
    plan = (branches.join(joint, "conv_id", "left").join(left_out, ["conv_id", "head"], "left").join(sizes, "conv_id", "left")
            .select("conv_id", "head", F.coalesce("j.depth", zero).alias("kept"),
                    F.greatest(F.coalesce("size", zero) - F.col("head"), zero).alias("own"),
                    *[F.coalesce(f"j.f{i}", zero).alias(f"j{i}") for i in parts],
                    *[F.coalesce(f"o{i}", zero).alias(f"o{i}") for i in parts]))

    def moved(i: int) -> Column:
        own = F.pmod(F.col(f"s{i}") - F.col(f"o{i}"), F.lit(PRIMES[i]))
        return F.pmod(F.col(f"j{i}") + own * _power(F.col("kept") - F.col("head"), PRIMES[i]) % PRIMES[i], F.lit(PRIMES[i]))

    rests = (sums.join(plan, "conv_id").filter("place > head")
             .select("conv_id", (F.col("kept") + F.col("place") - F.col("head")).alias("depth"),
                     *[moved(i).alias(f"f{i}") for i in parts], "digest", "words"))
    starts = branches.select("conv_id", zero.alias("depth"), *[zero.alias(f"f{i}") for i in parts],
                             F.lit(None).cast("string").alias("digest"), zero.alias("words"))
    depths = plan.select("conv_id", (F.col("kept") + F.col("own")).alias("turns"))
    return (starts.unionByName(heads).unionByName(rests).join(depths, "conv_id")
            .withColumn("ends", F.col("depth") == F.col("turns")).drop("turns"))


def _end_digests(members: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids that end there, in order and comma-joined. The sorted ids are
    hashed as they pass by, so a node where very many conversations end needs no list in memory."""
    share_library(members.sparkSession)
    types = ", ".join(f"{c} long" for c in NODE)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*[pa.array([v], pa.int64()) for v in node], pa.array([digest.hexdigest()])],
                                              [*NODE, "ends_sha256"])

        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in NODE])
            ids = batch.column("conv_id").to_pylist()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
                if a == b:
                    continue
                text, key = ",".join(map(str, ids[a:b])).encode(), keys[a].tolist()
                if key == node:
                    digest.update(b"," + text)
                    continue
                if node is not None:
                    yield row()
                node, digest = key, sha256(text)
        if node is not None:
            yield row()

    ends = members.filter("ends").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ends.mapInArrow(work, f"{types}, ends_sha256 string")


def prefix_trie(turns: DataFrame, branches: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` holds conv_id, turn, role and text; null roles and texts count as empty. ``branches`` holds
    conv_id, base_id and head once per conversation: it starts with the first ``head`` turns of the base,
    or all if there are fewer, and goes on with its own after as many. Without ``branches`` each
    conversation stands as stored. Other columns are ignored; without conversations there is no node.

    Columns: conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id), n_convs (members),
    n_children, n_leaves (childless nodes at or below it), saved_tokens (words of texts at or below it that
    members share, counted for all but one), ends_sha256 (digest of the ids that end here).
    """
    folder = fresh_run_dir(turns.sparkSession, "prefix_trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return store_step(df, f"{folder}/{name}")

    if branches is None:
        branches = turns.select("conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("head")).distinct()
    branches = branches.select("conv_id", "base_id", F.col("head").cast("long").alias("head"))
    members = stored(beginnings(stored(turn_sums(turns), "sums"), branches), "members")

    same = F.coalesce(F.min("digest") == F.max("digest"), F.lit(True))
    clash = F.raise_error(F.lit("different beginnings have one fingerprint")).cast("long")
    grouped = members.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.when(same, F.count("*")).otherwise(clash).alias("n_convs"),
                                         F.max("digest").alias("digest"), F.max("words").alias("words"))
    above = {f"p{i}": F.pmod(F.col(f"f{i}") - _term("digest", F.col("depth"), i), F.lit(p)) for i, p in enumerate(PRIMES)}
    nodes = stored(grouped.withColumns(above).drop("digest"), "nodes")

    up = [(F.col("depth") - 1).alias("depth"), *[F.col(p).alias(f) for p, f in zip(PARENT, NODE[1:])]]
    children = nodes.filter("depth > 0").select(*up).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    counted = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "counted")

    # Each node counts once, at its smallest member; what lies below a node is what its members hold from there on.
    once = counted.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
                          (F.col("n_children") == 0).cast("long").alias("leaf"))
    held = members.select("conv_id", *NODE).join(once, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaf"])
    below = (sequence_context(held, "conv_id", ["depth"], running_sums=["saved", "leaf"], descending=True)
             .groupBy(*NODE).agg(F.sum("cum_leaf").alias("n_leaves"), F.sum("cum_saved").alias("saved_tokens")))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(f).alias(p) for p, f in zip(PARENT, NODE[1:])],
                           F.col("conv_id").alias("parent_conv_id"))
    return (counted.join(below, NODE).join(_end_digests(members), NODE, "left").join(parents, ["depth", *PARENT], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
