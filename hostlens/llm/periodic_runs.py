"""Stretches of text that repeat with a period, such as a template or a stuck generator.

A run is a stretch of words with smallest period q and a length of at least three
periods that no neighbouring word extends. At scale B the text is cut into blocks of B
words. An exact number-theoretic transform gives, for all distances at once, the sum of
squared differences between a block and the words that follow it; where it is zero the
block comes again. Such a distance is a possible period, and the stretch is extended
both ways as long as words stay equal. Scales double, so each run holds a block of
the scale that covers its period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.common import slices
from hostlens.llm.words import split_words

#: A prime that has roots of unity of every order up to 2^27.
PRIME, ROOT = np.uint64(2013265921), 31
LEAST_WORDS, LEAST_PERIODS = 24, 3
FIRST_BLOCK = 8  # a run of 24 words holds a whole block of 8 and its repeat at any distance up to 9


def transform(values: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row: residues modulo ``PRIME``, a power of two of them."""
    rows, n = values.shape
    root = pow(ROOT, (int(PRIME) - 1) // n, int(PRIME))
    if inverse:
        root = pow(root, -1, int(PRIME))
    powers, have = np.ones(max(n // 2, 1), np.uint64), 1
    while have < len(powers):
        powers[have:2 * have] = powers[:have] * np.uint64(pow(root, have, int(PRIME))) % PRIME
        have *= 2
    parts = n  # transforms of every parts-th value, one after another
    while parts > 1:
        parts //= 2
        low, high = values[:, :n // 2], values[:, n // 2:] * np.tile(powers[::parts], parts) % PRIME
        joined = np.empty((rows, parts, 2, n // 2 // parts), np.uint64)
        joined[:, :, 0] = ((low + high) % PRIME).reshape(rows, parts, -1)
        joined[:, :, 1] = ((low + PRIME - high) % PRIME).reshape(rows, parts, -1)
        values = joined.reshape(rows, n)
    return values * np.uint64(pow(n, -1, int(PRIME))) % PRIME if inverse else values


def block_repeats(line: np.ndarray, starts: np.ndarray, block: int, nearest: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``starts`` and distances (``count`` from ``nearest`` on) at which the block comes again.

    A sum of squares that is a multiple of the prime but not zero looks like a repeat
    too; words decide when the stretch is extended.
    """
    size = 1 << (block + count - 2).bit_length()
    found_at, found = [], []
    for a in range(0, len(starts), max(1, (1 << 19) // size)):
        some = starts[a:a + max(1, (1 << 19) // size)]
        pattern, window = np.zeros((len(some), size), np.uint64), np.zeros((len(some), size), np.uint64)
        own = line[some[:, None] + np.arange(block)]
        pattern[:, :block] = own[:, ::-1]
        after = line[some[:, None] + nearest + np.arange(block + count - 1)]
        window[:, :after.shape[1]] = after
        shared = transform(transform(pattern) * transform(window) % PRIME, inverse=True)[:, block - 1:block - 1 + count]
        sums = np.zeros((len(some), after.shape[1] + 1), np.uint64)
        np.cumsum(after * after % PRIME, 1, out=sums[:, 1:])
        squares = (own * own % PRIME).sum(1)[:, None] + sums[:, block:] - sums[:, :count]
        row, distance = np.nonzero(squares % PRIME == 2 * shared % PRIME)
        found_at.append(some[row])
        found.append(distance + nearest)
    return np.concatenate([np.zeros(0, np.int64), *found_at]), np.concatenate([np.zeros(0, np.int64), *found])


def _equal_words(line: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words in a row, from ``at`` on in steps of 1 or -1, equal the word ``distance`` further on."""
    total, size = 0, 32
    while True:
        a, b = (at, min(at + size, len(line) - distance)) if step > 0 else (max(at - size + 1, 0), at + 1)
        if b <= a:
            return total
        differ = np.flatnonzero(line[a:b] != line[a + distance:b + distance])
        if len(differ):
            return total + int(differ[0] if step > 0 else b - a - 1 - differ[-1])
        total, at, size = total + b - a, at + step * (b - a), size * 2


def _covered(runs: list[tuple[int, int, int]], period: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each stretch lies in one of the runs of at most that period."""
    known = sorted((a, b) for a, b, q in runs if q <= period)
    if not known:
        return np.zeros(len(starts), bool)
    first, last = np.array(known).T
    furthest = np.append(0, np.maximum.accumulate(last))
    return furthest[np.searchsorted(first, starts, side="right")] >= ends


def find_in_line(line: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """First word, end and period of all runs of a line of residues; texts in it are parted by values that occur once.

    ``longest`` is the length of the longest text.
    """
    order = np.argsort(line, kind="stable")
    again = np.full(len(line), len(line))  # how far on each word comes again
    same = line[order[1:]] == line[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    runs: list[tuple[int, int, int]] = []
    block = FIRST_BLOCK
    while LEAST_PERIODS * block <= longest:
        nearest = 1 if block == FIRST_BLOCK else block
        starts = np.arange(0, len(line) - block, block)
        # a word that doesn't come again within the window rules its block out
        starts = starts[np.maximum.reduceat(again[:starts[-1] + block], starts) < 2 * block]
        starts = starts[~_covered(runs, block, starts, starts + 3 * block)]
        padded = np.append(line, np.full(2 * block, PRIME - np.uint64(1)))
        at, distance = block_repeats(padded, starts, block, nearest, 2 * block - nearest)
        # in a run with a shorter period, a repeat lies a multiple of that period away
        new = ~_covered(runs, block, at, at + block + distance)
        at, distance = at[new], distance[new]
        order = np.lexsort((at, distance))
        for own in np.split(order, np.flatnonzero(np.diff(distance[order])) + 1) if len(order) else []:
            d, own, end = int(distance[own[0]]), at[own], 0
            for a in own[~_covered(runs, block, own, own + block + d)].tolist():
                if a + block + d <= end:
                    continue
                ahead = _equal_words(line, a, d, 1)
                if ahead >= block:
                    first, end = a - _equal_words(line, a - 1, d, -1), a + ahead + d
                    if end - first >= max(LEAST_WORDS, LEAST_PERIODS * d):
                        runs.append((first, end, d))
        block *= 2
    return runs


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every document.

    ``runs`` has the start, length and period of each run, in words, by start and
    period. ``collapsed`` is the text with only the first period of each run, its words
    joined by single spaces. Null and empty texts have no runs and an empty collapsed
    text; repeated rows and null ids are kept; an empty table gives an empty one; other
    columns are ignored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            words = split_words(batch.column("text"))
            distinct, ids = np.unique(words.hashes, return_inverse=True)
            texts = len(words.counts)
            line = np.insert(ids, words.first[1:], len(distinct) + np.arange(texts)).astype(np.uint64)
            starts = words.first[:-1] + np.arange(texts)
            found: list[list[dict]] = [[] for _ in range(texts)]
            dropped = np.zeros(len(ids) + 1, np.int64)
            for a, b, q in sorted(find_in_line(line, int(words.counts.max(initial=0))), key=lambda r: (r[0], r[2])):
                text = int(np.searchsorted(starts, a, side="right")) - 1
                found[text].append({"start": a - int(starts[text]), "length": b - a, "period": q})
                dropped[a - text + q] += 1
                dropped[b - text] -= 1
            kept = np.cumsum(dropped[:-1]) == 0
            raw, left = words.data.tobytes(), []
            for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                if found[i]:
                    own = np.flatnonzero(kept[a:b]) + a
                    left.append(b" ".join([raw[x:y] for x, y in zip(words.start[own].tolist(), words.end[own].tolist())]))
                else:
                    left.append(b" ".join(raw[words.start[a]:words.end[b - 1]].split()) if b > a else b"")
            run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.array(found, pa.list_(run)), pa.array(left, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        read, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods, the one that starts first counts, then the one
    with the shorter period. Without runs its columns are null.
    """
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.aggregate("runs", none, lambda a, b: F.when(
        a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
