"""Near-duplicate documents: weighted MinHash over TF-IDF shingles, banded and verified.

Shingles are runs of five words. A shingle weighs its count in the text times its
inverse document frequency, which stays at 1 until half of all documents have the
shingle, so that a large group of copies doesn't lose weight by its size. Improved
consistent weighted sampling (Ioffe, 2010) draws samples that two documents share as
often as their weighted Jaccard similarity says. Documents that share a band of samples
are compared by their true similarity, in blocks of bounded size, and links join
documents to classes. No pair that shares a band goes uncompared unless both texts
already hang together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.common import saved, slices, with_ids, with_row_ids
from hostlens.llm.words import Words, mix, split_words, whole_hashes, window_hashes, window_starts

SHINGLE_WORDS = 5
BUCKETS = 1 << 16  # of document frequencies
PRIOR_DOCUMENTS = 1000  # that have no shingle in common with others: small tables say little about frequency
_HIGH = np.uint64(32)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 32-bit shingle ids of each text, repeated ones as often as they occur, and where each text's ids start.

    A text of one to four words is a single shingle.
    """
    counts, firsts = words.counts, words.first[:-1]
    ids = window_hashes(words.hashes, SHINGLE_WORDS)
    inside = np.flatnonzero(window_starts(words.first, SHINGLE_WORDS))
    parts = [(ids[inside] >> _HIGH) | (words.text_of()[inside].astype(np.uint64) << _HIGH)]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == n)
        if len(short):
            parts.append((window_hashes(words.hashes, n)[firsts[short]] >> _HIGH) | (short.astype(np.uint64) << _HIGH))
    every = np.sort(np.concatenate(parts))
    first = np.searchsorted(every, np.arange(len(counts) + 1).astype(np.uint64) << _HIGH)
    return every.astype(np.uint32), first


def _distinct(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each text, their counts, and where each text's distinct ids start."""
    new = np.ones(len(ids), bool)
    new[1:] = ids[1:] != ids[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    at = np.flatnonzero(new)
    return ids[at], np.diff(np.append(at, len(ids))), np.searchsorted(at, first)


def shingle_weights(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Inverse document frequency of each hashed shingle, from all documents; the table has a fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in slices(batches, "text", 2 << 20):
            ids, _, _ = _distinct(*shingles(split_words(batch.column("text"))))
            total += np.bincount(ids % BUCKETS, minlength=BUCKETS)
            texts += batch.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], texts))], ["bucket", "n"])

    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = {r[0]: r[1] for r in found.groupBy("bucket").agg(F.sum("n")).collect()}
    texts = counts.pop(-1, 0) + PRIOR_DOCUMENTS
    frequency = np.ones(BUCKETS)
    frequency[list(counts)] = list(counts.values())
    return np.clip(np.log2(texts / frequency), 0.05, 1).astype(np.float32)


class WeightedSampler:
    """Improved consistent weighted sampling: per sample r and c are Gamma(2, 1) and b is uniform, all from the id's hash.

    The random values come from tables of 65,536 draws, indexed by separate bits.
    """

    def __init__(self, samples: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.r = rng.gamma(2, 1, 1 << 16).astype(np.float32)
        self.b = rng.random(1 << 16).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, 1 << 16)).astype(np.float32)
        self.at_one = self.r * (1 - self.b)  # what a weight of 1 takes from log c, as its t is 0
        self.salts = rng.integers(1, 1 << 63, (samples, 2), np.uint64) | np.uint64(1)

    def sample(self, ids: np.ndarray, log_weights: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log of the smallest a for each text and sample: it stands for the chosen id and its t. All texts need an id."""
        other = np.flatnonzero(log_weights)
        ids = ids.astype(np.uint64)
        out = np.empty((len(first) - 1, len(self.salts)), np.float32)
        for k, (times, plus) in enumerate(self.salts):
            z = ids * times
            z += plus
            z ^= z >> _HIGH
            z *= times
            one, two = z >> np.uint64(48), (z >> _HIGH) & np.uint64(0xFFFF)
            log_a = self.log_c[two] - self.at_one[one]
            if len(other):
                i = one[other]
                t = np.floor(log_weights[other] / self.r[i] + self.b[i])
                log_a[other] -= self.r[i] * t
            out[:, k] = np.minimum.reduceat(log_a, first[:-1])
        return out


def _signatures(docs: DataFrame, weights: np.ndarray, bands: int, rows: int) -> DataFrame:
    """Per document: a hash of all its words, one key for each band, and its shingles."""
    log_weights = np.log(weights)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(bands * rows)
        for batch in slices(batches, "text", 1 << 20):
            words = split_words(batch.column("text"))
            whole_a, whole_b = whole_hashes(words)
            ids, first = shingles(words)
            some, counts, starts = _distinct(ids, first)
            full = np.diff(starts) > 0
            keys = np.zeros((0, bands), np.uint64)
            if full.any():
                log_weight = np.where(counts > 1, np.log(counts), 0).astype(np.float32) + log_weights[some % BUCKETS]
                drawn = sampler.sample(some, log_weight, np.append(starts[:-1][full], len(some)))
                drawn = drawn.view(np.uint32).astype(np.uint64).reshape(-1, bands, rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), drawn.shape[:2])
                for j in range(rows):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + drawn[:, :, j])
            raw = ids.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(whole_a.view(np.int64)), pa.array(whole_b.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(full) * bands).astype(np.int32)),
                                          pa.array(np.ascontiguousarray(keys).ravel().view(np.int64))),
                 pa.array([raw[4 * a:4 * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())], pa.binary())],
                ["doc_id", "whole_a", "whole_b", "bands", "shingles"])

    return docs.mapInArrow(read, "doc_id long, whole_a long, whole_b long, bands array<long>, shingles binary")


def similarities(sets: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of all pairs of a few texts, given their sorted shingle ids."""
    keys = []
    for ids in sets:  # the second occurrence of an id is an element of its own, and so on
        start = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        nth = np.arange(len(ids)) - np.repeat(start, np.diff(np.append(start, len(ids))))
        keys.append(ids.astype(np.uint64) | (nth.astype(np.uint64) << _HIGH))
    text = np.repeat(np.arange(len(sets)), [len(k) for k in keys])
    values, column, seen = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    weight = weights[(values & np.uint64(BUCKETS - 1)).astype(np.int64)].astype(np.float64)
    total = np.bincount(text, weight[column], len(sets))
    shared = np.cumsum(seen > 1) - 1
    use = seen[column] > 1
    text, column, weight = text[use], shared[column[use]], weight[seen > 1]
    common, step = np.zeros((len(sets), len(sets))), 4096
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    for a in range(0, len(weight), step):
        i, j = np.searchsorted(column, [a, a + step])
        has = np.zeros((len(sets), min(step, len(weight) - a)), np.float32)
        has[text[i:j], column[i:j] - a] = np.sqrt(weight[column[i:j]])
        common += has @ has.T
    return common / np.maximum(total[:, None] + total[None] - common, 1e-9)


def _links(blocks: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """Rows ``block``, ``doc_id``, ``shingles``, one block after another: links of each document to the first it hangs on."""
    def compare(ids: list[int], sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        near = similarities(sets, weights) >= least - 1e-6
        np.fill_diagonal(near, True)
        root, before = np.arange(len(ids)), None
        while before is None or (root != before).any():
            before = root
            root = np.where(near, root[None], len(ids)).min(1)
        return ((ids[i], ids[r]) for i, r in enumerate(root.tolist()) if i != r)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, sets, found = None, [], [], []
        for batch in batches:
            for b, doc_id, raw in zip(*(batch.column(c).to_pylist() for c in ("block", "doc_id", "shingles"))):
                if b != block:
                    if len(ids) > 1:
                        found += compare(ids, sets)
                    block, ids, sets = b, [], []
                ids.append(doc_id)
                sets.append(np.frombuffer(raw, np.uint32))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["a", "b"])
                found = []
        if len(ids) > 1 and (found := list(compare(ids, sets))):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["a", "b"])

    return blocks.mapInArrow(read, "a long, b long")


def join_links(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id that it hangs together with, for every id in links ``a`` - ``b``.

    Each round takes the smallest label among neighbours, then the label of that
    label, so long chains need few rounds.
    """
    links = links.where("a <> b")
    both = saved(links.union(links.select("b", "a")).distinct())
    labels = saved(both.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("b"))
                   .select("doc_id", F.least("doc_id", "b").alias("class_id")))
    while True:
        near = (both.join(labels, both["b"] == labels["doc_id"]).groupBy("a").agg(F.min("class_id").alias("near")))
        step = saved(labels.join(near, labels["doc_id"] == near["a"]).select(
            "doc_id", "class_id", F.least("class_id", "near").alias("next")))
        of = step.select(F.col("doc_id").alias("next"), F.col("next").alias("further"))
        new = saved(step.join(of, "next").select("doc_id", F.least("next", "further").alias("new"), "class_id"))
        changed = new.where("new <> class_id").limit(1).count()
        labels = new.select("doc_id", F.col("new").alias("class_id"))
        if not changed:
            return labels


def _deal_in_blocks(shared: DataFrame, block: int) -> DataFrame:
    """``key`` and ``doc_id``: the texts of each band, those of a crowded band at random in blocks of about ``block`` texts."""
    part = F.pmod(F.xxhash64("doc_id", "band"), F.ceil(F.col("count") / F.lit(block)))
    return shared.select(F.struct("band", part.alias("part")).alias("key"), "doc_id")


def _deal_outsiders(crowded: DataFrame, classes: DataFrame, block: int) -> DataFrame:
    """``key`` and ``doc_id``: blocks that bring every text outside the largest class of its band together with all texts of the band.

    Texts of the largest class hang together already, so no pair of a band is left out.
    """
    known = (crowded.select("band", "doc_id").join(classes, "doc_id", "left")
             .select("band", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))
    largest = (known.groupBy("band", "class_id").count().groupBy("band")
               .agg(F.max_by("class_id", F.struct("count", "class_id")).alias("largest"),
                    F.sum("count").alias("all"), (F.sum("count") - F.max("count")).alias("outside"))
               .where("outside > 0")
               .select("band", "largest", F.ceil(F.col("all") / F.lit(block)).alias("parts"),
                       F.ceil(F.col("outside") / F.lit(block)).alias("groups")))
    known = known.join(largest, "band")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    members = known.select("band", "doc_id", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), every("groups").alias("group"))
    outside = known.where("class_id <> largest").select(
        "band", "doc_id", every("parts").alias("part"), F.pmod(F.xxhash64("doc_id"), "groups").alias("group"))
    return members.union(outside.select(*members.columns)).select(F.struct("band", "part", "group").alias("key"), "doc_id")


def group_near_duplicates(docs: DataFrame, least: float = 0.8, bands: int = 14, rows: int = 4, block: int = 128,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id of its class, for every document.

    Texts with equal words share a class, texts without words too; a null text is
    alone. Two different texts are linked from a weighted similarity of ``least`` on:
    at 0.8 they meet in some band with a chance of 99.9 percent. Where more than
    ``block`` texts share a band they are first compared in random blocks, which joins
    large groups; then texts that stayed outside the band's largest class are compared
    with all texts of the band. An empty table gives an empty one; other columns are
    ignored. Ids must be unique.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    given = texts.where(F.col("text").isNotNull())
    weights = shingle_weights(given)
    signed = saved(_signatures(given, weights, bands, rows))
    whole = ["whole_a", "whole_b"]
    holders = saved(signed.groupBy(*whole).agg(F.min("doc_id").alias("doc_id")))

    def links(dealt: DataFrame, strategy: str | None = None) -> DataFrame:
        members = (dealt.groupBy("key").agg(F.sort_array(F.collect_set("doc_id")).alias("members"))
                   .where(F.size("members") > 1).groupBy("members").count())
        of = saved(members.select(F.xxhash64("members").alias("block"), F.explode("members").alias("doc_id")))
        blocks = ((of.hint(strategy) if strategy else of).join(signed.select("doc_id", "shingles"), "doc_id")
                  .repartition("block").sortWithinPartitions("block", "doc_id"))
        return saved(_links(blocks, weights, least))

    banded = (signed.select("doc_id", "bands").join(holders.select("doc_id"), "doc_id", "left_semi")
              .select("doc_id", F.explode("bands").alias("band")))
    shared = saved(banded.join(banded.groupBy("band").count().where("count > 1"), "band"))
    # these members grow with the input, so they are never broadcast
    found = links(_deal_in_blocks(shared, block), "merge")
    classes = join_links(found)
    crowded = shared.where(F.col("count") > block)
    if not crowded.isEmpty():
        # mostly few: Spark sees the size of the written table and spares a shuffle of all shingles where it is small
        more = links(_deal_outsiders(crowded, classes, block))
        if not more.isEmpty():
            classes = join_links(found.union(more))
    held = holders.join(classes, "doc_id", "left").select(*whole, F.coalesce("class_id", "doc_id").alias("class_id"))
    grouped = signed.select("doc_id", *whole).join(held, whole).select("doc_id", "class_id")
    return grouped.union(texts.where(F.col("text").isNull()).select("doc_id", F.col("doc_id").alias("class_id")))


def keep_one_of_each(docs: DataFrame, classes: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the smallest id of their class, in their own columns; of rows with the same id and text one stays."""
    chosen = saved(classes.where("doc_id = class_id").groupBy("doc_id").count())
    repeated = chosen.where("count > 1")
    if repeated.isEmpty():
        return with_ids(docs, chosen, id_col)
    # mostly few: Spark sees the size of the written table and spares a second shuffle of all texts where it is small
    return with_ids(docs, chosen.where("count = 1"), id_col).union(
        with_ids(docs, saved(repeated), id_col).dropDuplicates([id_col, text_col]))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class of near duplicates, in its own columns: the one with the smallest id.

    Repeated rows count as one document. Rows without an id come after all others: they
    are told apart by their text, so one of each text takes part, and one stays if its
    class has no row with an id.
    """
    rows, name = with_row_ids(docs, id_col, text_col)
    return keep_one_of_each(rows, group_near_duplicates(rows, id_col=name, text_col=text_col), name, text_col).drop(name)
