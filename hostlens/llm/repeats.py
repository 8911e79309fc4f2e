"""Passages that occur more than once in a corpus: seed and extend.

Seeds are winnowed anchors: the smallest hash of 12 words in every window. Documents
that share an anchor are matched around it, in both directions, by the hashes of all
windows that hold the anchor; windows that match run together to maximal repeats.
Texts that are equal as a whole are matched as a whole, and only one of each takes
part in the rest. Runs of words are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.common import saved, slices
from hostlens.llm.words import Words, split_words, whole_hashes, window_hashes, window_starts

SEED_WORDS = 12
_PLACE = np.uint64((1 << 30) - 1)


def window_seeds(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window of ``size`` words inside one text, the place of its seed, and the hashes of all seeds' words.

    A window's seed is its smallest group of ``SEED_WORDS`` words, so equal windows have equal seeds.
    """
    inside = np.flatnonzero(window_starts(words.first, size))
    groups = window_hashes(words.hashes, SEED_WORDS)
    if not len(inside):
        return inside, inside, groups
    span = size - SEED_WORDS + 1
    least = (groups & ~_PLACE) | np.arange(len(groups), dtype=np.uint64)
    step, n = 1, len(words.hashes) - size + 1
    while step * 2 <= span:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:n], least[span - step:span - step + n])
    return inside, (least[inside] & _PLACE).astype(np.int64), groups


def _summaries(docs: DataFrame, size: int) -> DataFrame:
    """Per document: a hash of all its words, their number, the SHA-256 of the words joined by spaces, and its seeds."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            words = split_words(batch.column("text"))
            counts = words.counts
            whole_a, whole_b = whole_hashes(words)
            _, seeds, groups = window_seeds(words, size)
            seeds = np.unique(seeds)
            raw = words.data.tobytes()
            start = np.append(words.start, len(raw))[words.first[:-1]]
            end = np.append(0, words.end)[words.first[1:]]
            digests = [hashlib.sha256(b" ".join(raw[a:b].split())).hexdigest() for a, b in zip(start.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(whole_a.view(np.int64)), pa.array(whole_b.view(np.int64)),
                 pa.array(counts), pa.array(digests),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(seeds, words.first).astype(np.int32)),
                                          pa.array(groups[seeds].view(np.int64)))],
                ["doc_id", "whole_a", "whole_b", "n_words", "sha256", "seeds"])

    return docs.mapInArrow(read, "doc_id long, whole_a long, whole_b long, n_words long, sha256 string, seeds array<long>")


def _windows(texts: DataFrame, size: int) -> DataFrame:
    """Hash and first word of every window whose seed is among the row's ``seeds`` (or another row's: more does no harm)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            words = split_words(batch.column("text"))
            inside, seed, groups = window_seeds(words, size)
            wanted = np.unique(batch.column("seeds").flatten().to_numpy().view(np.uint64))
            used = np.unique(seed)
            shared = np.zeros(len(groups), bool)
            shared[used] = np.isin(groups[used], wanted)
            at = inside[shared[seed]]
            text = np.searchsorted(words.first, at, side="right") - 1
            hashes = window_hashes(words.hashes, size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at].view(np.int64)), batch.column("doc_id").take(pa.array(text)),
                 pa.array((at - words.first[text]).astype(np.int32))], ["window", "doc_id", "at"])

    return texts.select("doc_id", "text", "seeds").mapInArrow(read, "window long, doc_id long, at int")


def join_windows(starts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Maximal runs of words (first, past the last) that windows starting at the given words cover."""
    starts = np.sort(starts)
    breaks = np.flatnonzero(np.diff(starts) > size)
    return list(zip(starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, len(starts) - 1)] + size).tolist()))


def _cut(texts: DataFrame, size: int) -> DataFrame:
    """Rows with ``text`` and the starts of repeated windows ``at``: their repeats, and the SHA-256 of the words left."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats, removed, digests = [], [], []
            for text, at in zip(batch.column("text"), batch.column("at")):
                words, end, kept = text.as_py().encode().split(), 0, []
                runs = join_windows(at.values.to_numpy(), size)
                for a, b in runs:
                    kept += words[end:a]
                    end = b
                kept += words[end:]
                repeats.append([{"first": a, "end": b} for a, b in runs])
                removed.append(len(words) - len(kept))
                digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            run = pa.struct([("first", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(digests), pa.array(repeats, pa.list_(run))],
                ["doc_id", "cut_words", "cut_sha256", "runs"])

    return texts.mapInArrow(cut, "doc_id long, cut_words long, cut_sha256 string, runs array<struct<first: int, end: int>>")


def find_repeats(docs: DataFrame, size: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's maximal repeats of ``size`` words or more, which also occur elsewhere in the corpus.

    Returns ``doc_id``, ``n_words``, ``n_removed`` (words in repeats), ``kept_sha256``
    (of the other words, joined by single spaces) and ``repeats``, an array of word
    ranges. Every occurrence counts, the first one and those in the same text too.
    Null, empty and short texts have no repeats; an empty table gives an empty one;
    other columns are ignored. Ids must be unique.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    summaries = saved(_summaries(rows, size))
    whole = ["whole_a", "whole_b", "n_words"]
    copies = (summaries.where(F.col("n_words") >= size).groupBy(*whole)
              .agg(F.min("doc_id").alias("holder"), F.count("*").alias("copies")))
    told = saved(summaries.drop("seeds").join(copies, whole, "left").select(
        "doc_id", "n_words", "sha256", "holder", F.coalesce("copies", F.lit(0)).alias("copies")))
    holders = told.where(F.col("holder") == F.col("doc_id")).select("doc_id")
    seeds = summaries.join(holders, "doc_id", "left_semi").select("doc_id", F.explode("seeds").alias("seed"))
    shared = seeds.groupBy("seed").count().where("count > 1").select("seed")
    seeded = seeds.join(shared, "seed").groupBy("doc_id").agg(F.collect_set("seed").alias("seeds"))
    texts = saved(rows.join(seeded, "doc_id"))
    windows = saved(_windows(texts, size))
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    alone = told.where(F.col("copies") == 1).select("doc_id")
    starts = (windows.join(repeated, "window").groupBy("doc_id").agg(F.collect_list("at").alias("at"))
              .join(alone, "doc_id", "left_semi"))
    cut = _cut(texts.select("doc_id", "text").join(starts, "doc_id"), size)
    copied = F.col("copies") > 1
    everything = F.array(F.struct(F.lit(0).alias("first"), F.col("n_words").cast("int").alias("end")))
    return told.join(cut, "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(copied, F.col("n_words")).otherwise(F.coalesce("cut_words", F.lit(0))).alias("n_removed"),
        F.when(copied, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("cut_sha256", "sha256")).alias("kept_sha256"),
        F.when(copied, everything).otherwise(F.coalesce("runs", F.array().cast(cut.schema["runs"].dataType))).alias("repeats"))


def cut_repeats(docs: DataFrame, repeats: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their repeats, in their own columns.

    Texts without repeats stay as they are, character for character; in others the
    words left are joined by single spaces. Documents of which no word is left go.
    """
    place = docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns[:-1]
            texts = columns[place].to_pylist()
            for i, runs in enumerate(batch.columns[-1].to_pylist()):
                if runs:
                    words, end, kept = texts[i].encode().split(), 0, []
                    for run in runs:
                        kept += words[end:run["first"]]
                        end = run["end"]
                    texts[i] = b" ".join(kept + words[end:]).decode()
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    names, schema = docs.columns, docs.schema
    found = repeats.where("n_removed > 0").select(F.col("doc_id").alias("_id"), "repeats", (F.col("n_removed") == F.col("n_words")).alias("_gone"))
    joined = docs.join(found, docs[id_col] == found["_id"], "left").where(~F.coalesce(found["_gone"], F.lit(False)))
    return joined.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(names)], found["repeats"].alias("runs")).mapInArrow(cut, schema)
