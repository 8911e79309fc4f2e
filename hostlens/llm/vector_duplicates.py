"""Near-duplicate embeddings: binary codes of randomly rotated vectors, with exact checks where they can't decide.

Vectors meet where the largest coordinates of some random rotations agree; how many
rotations that takes follows from the number of vectors, so that a pair at the limit
meets with a set chance. A vector's code is the signs of one more rotation. With a
stored factor it estimates the cosine to any vector without bias, and the estimate's
confidence bound tells which pairs are worth an exact computation (Gao and Long, 2024).

Large groups of copies don't grow with their square: vectors within half the allowed
angle of a common one are all linked, so such a ball counts as one from then on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.llm.common import saved
from hostlens.llm.near_duplicates import join_links
from hostlens.llm.words import mix

PER_KEY = 4  # vectors that share a key by chance, about
CROWDED = 32  # vectors that share a key in a group of copies
BLOCK = 1024  # entries compared at once
MARGIN = 1e-7  # radians that rounding may cost
CODE = ["levels", "scale", "factor"]


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A random rotation: three times, random signs and a Hadamard matrix. The size must be a power of two."""
    size = vectors.shape[1]
    mixing = np.ones((1, 1))
    while len(mixing) < size:
        mixing = np.block([[mixing, mixing], [mixing, -mixing]])
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], (3, size)) / math.sqrt(size):
        vectors = (vectors * signs) @ mixing
    return vectors


def largest(vectors: np.ndarray, most: int) -> np.ndarray:
    """Which of the first ``most`` coordinates is largest, and its sign, as one number."""
    at = np.abs(vectors[:, :most]).argmax(1)
    return 2 * at + (vectors[np.arange(len(vectors)), at] > 0)


def key_plan(vectors: int, size: int, least: float, recall: float) -> tuple[list[int], int]:
    """How many coordinates each rotation of a key looks at, and how many keys each vector gets.

    A key has as many values as there are vectors, but for ``PER_KEY``. Pairs with a
    cosine of ``least`` share some key with the chance ``recall``; a trial with random
    pairs tells how often they share one.
    """
    bits, full = math.log2(max(vectors / PER_KEY, 2)), math.log2(2 * size)
    looks = [size] * int(bits / full)
    if bits % full > 0.5 or not looks:
        looks.append(min(size, math.ceil(2 ** (bits % full) / 2)))
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=(2, 20000, size))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(1)[:, None] * a
    b = least * a + math.sqrt(1 - least * least) * b / np.maximum(np.linalg.norm(b, axis=1), 1e-9)[:, None]
    chance = math.prod(float((largest(a, n) == largest(b, n)).mean()) for n in looks)
    return looks, math.ceil(math.log(1 - recall) / math.log(1 - min(chance, 0.999)))


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated unit vectors in steps of a sixteenth of their range, the size of a step, and each code's own factor.

    The upper half of the steps is positive, so the signs, which are the code, need no room of their own.
    """
    size = units.shape[1]
    turned = rotate(units, 0)
    scale = np.abs(turned).max(1) / 7.5 + 1e-12
    levels = np.clip(np.floor(turned / scale[:, None]) + 8, 0, 15).astype(np.uint8)
    return levels, scale, np.abs(turned).sum(1) / math.sqrt(size)


def highest_cosines(levels: np.ndarray, scale: np.ndarray, factor: np.ndarray, spread: float = 4) -> np.ndarray:
    """Upper confidence bound of the cosine of all pairs: the estimate plus ``spread`` standard errors."""
    size = levels.shape[1]
    codes = np.where(levels > 7, 1, -1) / math.sqrt(size)
    found = codes @ ((levels - 7.5) * scale[:, None]).T / factor[:, None]
    error = np.sqrt((1 - factor ** 2).clip(0) / max(size - 1, 1) + scale ** 2 / 12) / factor
    return (found + found.T) / 2 + spread * (error[:, None] + error[None]) / 2


def _codes(nodes: DataFrame, size: int, looks: list[int], tables: int) -> DataFrame:
    """``node``, the keys and the code of each unit vector."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            units = np.zeros((len(sizes), size))  # shorter vectors end with zeros; their keys differ by their size
            units[np.arange(size) < sizes[:, None]] = batch.column("unit").flatten().to_numpy()
            keys = np.empty((len(sizes), tables), np.uint64)
            for t in range(tables):
                keys[:, t] = mix(sizes.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(t))
                for k, most in enumerate(looks):
                    keys[:, t] = mix(keys[:, t] + largest(rotate(units, 1 + t * len(looks) + k), most).astype(np.uint64))
            levels, scale, factor = encode(units)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                 pa.array([(x[::2] * 16 + x[1::2]).tobytes() for x in levels]), pa.array(scale.astype(np.float32)), pa.array(factor.astype(np.float32))],
                ["node", "keys", *CODE])

    return nodes.select("node", "size", "unit").mapInArrow(read, "node long, keys array<long>, levels binary, scale float, factor float")


def _near_balls(entries: DataFrame, angle: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of balls that share a block of entries and may hold linked vectors, by the bounds of their codes."""
    def compare(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        balls, raw, *numbers = zip(*rows)
        balls, (scale, factor, reach) = np.array(balls), np.array(numbers)
        packed = np.frombuffer(b"".join(raw), np.uint8).reshape(len(rows), -1)
        levels = np.stack([packed >> 4, packed & 15], 2).reshape(len(rows), -1)
        limit = np.cos(np.minimum(angle + reach[:, None] + reach[None], math.pi))
        near = (highest_cosines(levels, scale, factor) >= limit) & (balls[:, None] < balls[None])
        i, j = np.nonzero(near)
        return zip(balls[i].tolist(), balls[j].tolist())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = None, []
        for batch in chain(batches, [None]):
            found = set()
            for at, *row in zip(*(c.to_pylist() for c in batch.columns)) if batch else [(None,)]:
                if at != block:
                    if len(rows) > 1:
                        found.update(compare(rows))
                    block, rows = at, []
                rows.append(row)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["a", "b"])

    # entries of a crowded key are dealt into parts, and each two parts are a block
    crowded = entries.groupBy("key").count().where(F.col("count") > BLOCK)
    parts = F.ceil(F.col("count") / F.lit(BLOCK // 2))
    dealt = (entries.join(crowded, "key", "left").withColumn("part", F.pmod(F.xxhash64("ball"), parts))
             .withColumn("other", F.explode(F.when(F.col("count").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
                 F.filter(F.sequence(F.lit(0).cast("long"), parts - 1), lambda j: j != F.col("part"))))))
    blocks = dealt.select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
                          "ball", *CODE, "reach")
    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(read, "a long, b long").distinct()


def _cosine(a: str, b: str) -> Column:
    """Of two unit vectors."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _balls(codes: DataFrame, nodes: DataFrame, angle: float) -> DataFrame:
    """``node``, ``ball`` and ``cosine`` of vectors that lie within half the angle of a common one, the ball's centre."""
    keyed = codes.select("node", F.explode("keys").alias("key"))
    crowded = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("ball")).where(F.col("n") > CROWDED)
    near = keyed.join(crowded, "key").select("node", "ball").distinct()
    centres = nodes.join(near.select(F.col("ball").alias("node")).distinct(), "node").select(
        F.col("node").alias("ball"), F.col("unit").alias("centre"), F.col("size").alias("centre_size"))
    found = (near.join(nodes.select("node", "unit", "size"), "node").join(centres, "ball").where("size = centre_size")
             .select("node", "ball", _cosine("unit", "centre").alias("cosine")).where(F.col("cosine") >= math.cos(angle / 2 - MARGIN)))
    return found.groupBy("node").agg(F.min(F.struct("ball", "cosine")).alias("b")).select("node", "b.ball", "b.cosine")


def link_vectors(vectors: DataFrame, least: float = 0.9, recall: float = 0.999, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every vector, linked from a cosine of ``least`` on.

    ``n_links`` counts the other rows linked directly and ``component_id`` is the
    smallest id that links lead to. Links are exact; a pair at the limit is found with
    the chance ``recall``, closer pairs almost always. Vectors that are null, zero or
    hold a component that is null or not finite, and vectors of different sizes, are
    not linked. Repeated rows count as vectors of their own; an empty table gives an
    empty one; other columns are ignored.
    """
    angle = math.acos(least)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # scaled by its largest component first, so that no square is lost
    high = F.array_max(F.transform("vector", lambda x: F.abs(x)))
    distinct = (rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                .withColumn("scaled", F.transform("vector", lambda x: x / high))
                .withColumn("norm", F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda t, x: t + x * x))))
    nodes = saved(distinct.select(F.monotonically_increasing_id().alias("node"), "vector", "first", "copies", F.size("vector").alias("size"),
                                  F.transform("scaled", lambda x: x / F.col("norm")).alias("unit")))
    about = nodes.agg(F.count("*"), F.max("size")).first()
    size = 1 << max(1, math.ceil(math.log2(about[1] or 2)))
    looks, tables = key_plan(about[0], size, least, recall)
    codes = saved(_codes(nodes, size, looks, tables))
    members = saved(_balls(codes, nodes, angle))
    placed = saved(nodes.join(members, "node", "left").select(
        "node", "first", "copies", F.coalesce("ball", "node").alias("ball"), F.acos(F.least(F.coalesce("cosine", F.lit(1.0)), F.lit(1.0))).alias("away")))
    balls = saved(placed.groupBy("ball").agg(F.sum("copies").alias("weight"), F.max("away").alias("reach"), F.min("first").alias("first")))

    keyed = codes.join(members, "node", "left_anti").select("node", F.explode("keys").alias("key"), *CODE)
    alone = keyed.select("key", F.col("node").alias("ball"), *CODE, F.lit(0.0).alias("reach"))
    joint = codes.join(members.select("node", "ball"), "node").select("ball", F.explode("keys").alias("key")).distinct()
    of = balls.join(members.select("ball").distinct(), "ball").join(codes.withColumnRenamed("node", "ball"), "ball")
    entries = alone.union(joint.join(of.select("ball", *CODE, "reach"), "ball").select("key", "ball", *CODE, "reach"))

    # pairs of balls: all of their vectors are linked, none, or each pair has to be looked at
    centres = balls.join(nodes.select(F.col("node").alias("ball"), "unit", "size"), "ball")
    side = lambda of, name: of.select([F.col(c).alias(name if c == "ball" else f"{c}_{name}") for c in of.columns])
    apart, reach = F.acos(F.greatest(F.least("cosine", F.lit(1.0)), F.lit(-1.0))), F.col("reach_a") + F.col("reach_b")
    met = _near_balls(entries, angle).join(side(centres, "a"), "a").join(side(centres, "b"), "b").where("size_a = size_b")
    near = saved(met.withColumn("cosine", _cosine("unit_a", "unit_b")).select(
        "a", "b", "weight_a", "weight_b",
        F.when(reach == 0, F.col("cosine") >= least).otherwise(apart + reach <= angle - MARGIN).alias("all"),
        ((reach > 0) & (apart - reach <= angle + MARGIN)).alias("some")))
    whole = near.where("all")
    single = placed.join(nodes.select("node", "unit"), "node").select("ball", "node", "copies", "unit")
    partly = saved(near.where("some and not all").select("a", "b").join(side(single, "a"), "a").join(side(single, "b"), "b")
                   .where(_cosine("unit_a", "unit_b") >= least).select("a", "b", "node_a", "node_b", "copies_a", "copies_b"))

    # what the other side of each pair weighs, summed for each ball or vector
    summed = lambda pairs, key, n: (pairs.select(F.col(f"{key}a").alias("id"), F.col(f"{n}_b").alias("n"))
                                    .union(pairs.select(f"{key}b", f"{n}_a")).groupBy("id").agg(F.sum("n").alias("n")))
    of_balls = summed(whole, "", "weight").select(F.col("id").alias("ball"), F.col("n").alias("whole"))
    of_nodes = summed(partly, "node_", "copies").select(F.col("id").alias("node"), F.col("n").alias("partly"))
    classes = join_links(whole.select("a", "b").union(partly.select("a", "b"))).withColumnRenamed("doc_id", "ball")
    placed_in = balls.join(classes, "ball", "left").select("ball", "weight", "first", F.coalesce("class_id", "ball").alias("class"))
    ids = placed_in.groupBy("class").agg(F.min("first").alias("component_id"))
    linked = (placed.select("node", "ball").join(placed_in.join(ids, "class").join(of_balls, "ball", "left"), "ball")
              .join(of_nodes, "node", "left").select("node", "component_id", (
                  F.col("weight") - 1 + F.coalesce("whole", F.lit(0)) + F.coalesce("partly", F.lit(0))).alias("n_links")))
    return rows.join(nodes.select("vector", "node").join(linked, "node"), "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
