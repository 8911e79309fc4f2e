"""Benchmark passages in a corpus: q-gram filter, then banded alignment.

By the q-gram lemma, a passage of m characters with at most k edits shares at least
``m + 1 - q (k + 1)`` q-grams with its item, on diagonals at most k apart. Shared
q-grams are counted in bands of diagonals that overlap, so one band holds them all;
only regions that reach the bound are aligned. Shorter items are looked up whole, at
word boundaries. Characters are the UTF-8 bytes of the lower-cased text, with all
ASCII white space equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.common import slices, with_ids
from hostlens.llm.words import mix, text_bytes

Q = 10  # so that one edit in twenty characters always leaves a q-gram
_BITS = 20
_MOST_HITS = 1 << 22  # looked at together
_SAME_GAP = np.arange(256, dtype=np.uint8)
_SAME_GAP[0x09:0x0E] = 0x20
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True


def _plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(pc.utf8_lower(texts))
    return _SAME_GAP[data], offsets


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from each place on; ``data`` ends with eight spare bytes."""
    n = max(len(data) - 8 - Q + 1, 0)
    eight = np.ndarray((n,), "<u8", data, 0, (1,))
    two = np.ndarray((n,), "<u2", data, 8, (1,))
    out = eight * np.uint64(0x9E3779B97F4A7C15)
    out ^= two * np.uint64(0xD6E8FEB86659FD93)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out


@dataclass
class Items:
    """Benchmark items with an index of their q-grams; ``budget`` is the edits allowed, ``bound`` the q-grams then shared."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    budget: np.ndarray
    bound: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray
    short: dict[bytes, list[int]]

    @classmethod
    def index(cls, ids: list[int], texts: list[str], edit_share: float) -> Items:
        data, offsets = _plain(pa.array(texts, pa.string()))
        sizes = np.diff(offsets)
        budget = np.clip((edit_share * sizes).astype(int), 0, np.maximum(sizes // Q - 1, 0))
        grams = _grams(data)
        place = np.arange(len(grams))
        item = np.searchsorted(offsets, place, side="right") - 1
        inside = place + Q <= offsets[item + 1]
        grams, item, place = grams[inside], item[inside], (place - offsets[item])[inside]
        order = np.argsort(grams, kind="stable")
        seen = np.zeros(1 << _BITS, bool)
        seen[grams >> np.uint64(64 - _BITS)] = True
        short: dict[bytes, list[int]] = {}
        for i in np.flatnonzero((sizes > 0) & (sizes < Q)).tolist():
            short.setdefault(data[offsets[i]:offsets[i + 1]].tobytes(), []).append(i)
        return cls(np.array(ids, np.int64), data, offsets, budget, sizes + 1 - Q * (budget + 1),
                   grams[order], item[order], place[order], seen, short)


def find_short(data: np.ndarray, offsets: np.ndarray, items: Items) -> dict[tuple[int, int], int]:
    """End of the first place where each text has each item of under ``Q`` bytes between word boundaries."""
    word = _IN_WORD[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~(word[1:] & word[:-1])
    edge[offsets] = True
    found: dict[tuple[int, int], int] = {}
    eight = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    for size in sorted({len(x) for x in items.short}):
        at = np.flatnonzero(edge[:len(data) - 8 - size + 1] & edge[size:len(data) - 8 + 1])
        mask = np.uint64((1 << (8 * min(size, 8))) - 1)
        wanted = np.array([int.from_bytes(x[:8], "little") for x in items.short if len(x) == size], np.uint64)
        at = at[np.isin(eight[at] & mask, wanted)]
        text = np.searchsorted(offsets, at, side="right") - 1
        inside = at + size <= offsets[text + 1]
        for t, a in zip(text[inside].tolist(), at[inside].tolist()):
            for i in items.short.get(data[a:a + size].tobytes(), ()):
                found.setdefault((t, i), a + size - int(offsets[t]))
    return found


def find_regions(data: np.ndarray, offsets: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, item and lowest diagonal (from the text's start) of every band that reaches the item's bound."""
    grams = _grams(data)
    at = np.flatnonzero(items.seen[grams >> np.uint64(64 - _BITS)])
    low, high = (np.searchsorted(items.grams, grams[at], side) for side in ("left", "right"))
    some = high > low
    at, low, many = at[some], low[some], (high - low)[some]
    text = np.searchsorted(offsets, at, side="right") - 1
    fits = at + Q <= offsets[text + 1]
    at, low, many, text = at[fits], low[fits], many[fits], text[fits]
    width, longest = items.budget + 1, int(np.diff(items.offsets).max(initial=0))
    bands = int(np.diff(offsets).max(initial=0)) + longest + 2
    keys, counts = [], []
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(many) // _MOST_HITS)) + 1):
        n = many[part]
        hit = np.repeat(low[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        item = items.item[hit]
        diagonal = np.repeat(at[part] - offsets[text[part]], n) - items.place[hit] + longest  # not negative
        band = diagonal // width[item]
        key = (np.repeat(text[part], n) * len(items.ids) + item) * bands + band
        # a band reaches over two widths: each hit counts in its own one and in the one before
        key, count = np.unique(np.concatenate([key, key - (band > 0)]), return_counts=True)
        keys.append(key)
        counts.append(count)
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    count = np.bincount(place, np.concatenate(counts), len(key))
    pair, band = np.divmod(key, bands)
    text, item = np.divmod(pair, max(1, len(items.ids)))
    kept = count >= items.bound[item]
    text, item, band = text[kept], item[kept], band[kept]
    return text, item, band * (items.budget[item] + 1) - longest


def align(item: np.ndarray, text: np.ndarray, first: int, band: int) -> tuple[int, int]:
    """Fewest edits between the item and any part of the text on the diagonals ``first`` to ``first + band``, and where that part ends."""
    reach = np.zeros(len(item) + band, np.int16) - 1
    a, b = max(first, 0), min(first + len(reach), len(text))
    reach[a - first:b - first] = text[a:b]
    steps = np.arange(band, dtype=np.int32)
    edits = np.zeros(band, np.int32)
    for i, byte in enumerate(item):
        new = edits + (reach[i:i + band] != byte)
        np.minimum(new[:-1], edits[1:] + 1, out=new[:-1])
        edits = np.minimum.accumulate(new - steps) + steps
    best = int(edits.argmin())
    return int(edits[best]), first + len(item) + best


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
               block_bytes: int = 16 << 20) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits``, ``end_byte`` and ``item_bytes`` of each item found in each document, with its best match.

    Up to ``edit_share`` of an item's length may differ. Items of under ``Q`` bytes are
    found where they stand between word boundaries; null and empty ones are not
    searched. Null and empty texts hold no item; repeated rows and items are each reported; an empty table gives an empty
    one; other columns are ignored. A benchmark of over ``block_bytes`` is searched in
    blocks, each in one pass over the documents.
    """
    wanted = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).cast("string").alias("text")).where(
        F.octet_length("text") > 0)
    blocks = 1 + (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    spark = docs.sparkSession

    def search(block: int) -> DataFrame:
        rows = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Items.index([r["id"] for r in rows], [r["text"] for r in rows], edit_share))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in slices(batches, "text", 1 << 20):
                data, offsets = _plain(batch.column("text"))
                best = {pair: (0, end) for pair, end in find_short(data, offsets, items).items()}
                for t, i, first in zip(*(x.tolist() for x in find_regions(data, offsets, items))):
                    budget = int(items.budget[i])
                    if best.get((t, i), (budget + 1,))[0] == 0:
                        continue
                    item = items.data[items.offsets[i]:items.offsets[i + 1]]
                    found = align(item, data[offsets[t]:offsets[t + 1]], first - budget, 4 * budget + 3)
                    if found[0] <= budget:
                        best[t, i] = min(found, best.get((t, i), found))
                if best:
                    t, i = np.array(list(best)).T
                    edits, end = np.array(list(best.values())).T
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(t)), pa.array(items.ids[i]), pa.array(edits, pa.int32()), pa.array(end),
                         pa.array(np.diff(items.offsets)[i], pa.int32())],
                        ["doc_id", "item_id", "edits", "end_byte", "item_bytes"])

        return texts.mapInArrow(find, "doc_id long, item_id long, edits int, end_byte long, item_bytes int")

    found = search(0)
    for block in range(1, blocks):
        found = found.union(search(block))
    return found


def drop_leaks(docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id", least_bytes: int = 20) -> DataFrame:
    """The documents that hold no benchmark item, in their own columns.

    Items of under ``least_bytes``, such as a name or a number, also turn up by chance and drop no document.
    """
    return with_ids(docs, leaks.where(F.col("item_bytes") >= least_bytes), id_col, present=False)
