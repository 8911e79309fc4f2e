"""Toxicity scores from a small convolutional network over hashed word embeddings.

A word's vector is the sum of two hashed rows, one for the word and one for its first
four bytes. Filters over one, two and three words are max-pooled over the whole text.
The threshold between clean and toxic is calibrated for each language, which is
itself identified from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.common import chosen_by_class, slices
from hostlens.llm.languages import LanguageModel
from hostlens.llm.words import hash_spans, split_words

BUCKET_BITS = 16
WIDTHS = (1, 2, 3)
REACH, BINS = 32, 2048  # logits from -REACH to REACH are counted in so many bins


def word_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two table rows for each word, and where each text's words start."""
    words = split_words(texts, lower=True)
    head = hash_spans(words.data, words.start, np.minimum(words.end, words.start + 4))
    shift = np.uint64(64 - BUCKET_BITS)
    return np.stack([words.hashes >> shift, (head * np.uint64(0x9E3779B97F4A7C15)) >> shift], 1).astype(np.int64), words.first


@dataclass
class ToxicityModel:
    """``filters[k]`` maps a word vector to its part in each filter of ``WIDTHS[k]`` words."""

    table: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    top: np.ndarray
    thresholds: np.ndarray
    languages: LanguageModel

    def pooled(self, pieces: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest response of each filter in each text, where it is, and the word vectors."""
        vectors = self.table[pieces[:, 0]] + self.table[pieces[:, 1]]
        count, texts = self.filters[0].shape[1], len(first) - 1
        out = np.zeros((texts, len(WIDTHS) * count), np.float32)
        at = np.zeros(out.shape, np.int64)
        for k, width in enumerate(WIDTHS):
            long = np.flatnonzero(np.diff(first) >= width)
            if not len(long):
                continue
            parts = vectors @ self.filters[k]
            n = len(parts) - width + 1
            total = parts[:n, :count]
            for j in range(1, width):
                total = total + parts[j:n + j, j * count:(j + 1) * count]
            if width > 1:  # windows that reach into the next text
                over = (first[1:-1, None] - np.arange(1, width)).ravel()
                total[over[(over >= 0) & (over < n)]] = -np.inf
            columns = slice(k * count, (k + 1) * count)
            best = np.maximum.reduceat(total, first[:-1][long], axis=0)
            out[long, columns] = best
            at[long, columns] = -1 if not self._training else self._where(total, best, first, long)
        return out, at, vectors

    _training = False

    @staticmethod
    def _where(total: np.ndarray, best: np.ndarray, first: np.ndarray, long: np.ndarray) -> np.ndarray:
        return np.stack([first[i] + total[first[i]:first[i + 1]].argmax(0) for i in long])

    def logits(self, pieces: np.ndarray, first: np.ndarray) -> np.ndarray:
        out, _, _ = self.pooled(pieces, first)
        return np.maximum(out + self.bias, 0) @ self.top[:-1] + self.top[-1]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """1/2 is the threshold of the text's language."""
        language, _, _ = self.languages.predict(texts)
        z = self.logits(*word_pieces(texts)) - self.thresholds[language]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _start(pieces: np.ndarray, text: np.ndarray, toxic: np.ndarray, size: int, count: int, rng) -> tuple[np.ndarray, list]:
    """First dimension: how much likelier a piece is in toxic texts; the rest is small noise."""
    pairs = np.unique(np.concatenate([text * (1 << BUCKET_BITS) + pieces[:, 0], text * (1 << BUCKET_BITS) + pieces[:, 1]]))
    doc, piece = np.divmod(pairs, 1 << BUCKET_BITS)
    seen = [np.bincount(piece[toxic[doc] == c], minlength=1 << BUCKET_BITS) for c in (0, 1)]
    share = [(seen[c] + 0.5) / ((toxic == c).sum() + 1) for c in (0, 1)]
    table = rng.normal(0, 0.05, (1 << BUCKET_BITS, size)).astype(np.float32)
    table[:, 0] = np.where(seen[0] + seen[1] >= 3, np.log(share[1] / share[0]) / 4, 0)
    filters = [rng.normal(0, 0.1, (size, width * count)).astype(np.float32) for width in WIDTHS]
    for f in filters:
        f[0, 0] += 1
    return table, filters


def fit_toxicity(docs: DataFrame, languages: LanguageModel, text_col: str = "text", label_col: str = "toxic",
                 id_col: str = "doc_id", per_class: int = 2000, passes: int = 6, size: int = 8, count: int = 6,
                 seed: int = 7, labels: DataFrame | None = None) -> ToxicityModel:
    """Fit on the rows labelled 0 or 1, in ``docs`` itself or by id in the table ``labels``.

    The network learns from about ``per_class`` rows of each label, at most four fifths
    of them. All other rows are scored to set the thresholds; they count as much as
    their label has rows in their language, so the thresholds suit the table's own
    share of toxic texts. Without rows of both labels every text scores just under
    one half.
    """
    known_label, label = F.col(label_col).isin(0, 1), F.col(label_col).cast("int").alias("label")
    texts = [F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")]
    if labels is None:
        given = docs.where(known_label).select(*texts, label)
        with_labels = lambda rows: rows
    else:
        given, marks = docs.select(*texts), labels.where(known_label).select(F.col(id_col).alias("id"), label)
        with_labels = lambda rows: rows.join(marks, "id")
    rows = with_labels(given).select("id", "text", "label")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            pieces, first = word_pieces(batch.column("text"))
            raw = [pieces[a:b].astype("<u2").tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(languages.predict(batch.column("text"))[0]),
                 pa.array(raw, pa.binary())], ["id", "label", "lang", "pieces"])

    chosen = chosen_by_class(rows, "label", "id", per_class, 0.8)
    sample = sorted(rows.where(chosen).mapInArrow(
        encode, "id long, label int, lang long, pieces binary").collect(), key=lambda r: r["id"])
    rng = np.random.default_rng(seed)
    rng.shuffle(sample)
    toxic = np.array([r["label"] for r in sample])
    known = max(1, len(languages.languages))
    if len(set(toxic.tolist())) < 2:
        nothing = [np.zeros((size, w * count), np.float32) for w in WIDTHS]
        return ToxicityModel(np.zeros((1 << BUCKET_BITS, size), np.float32), nothing, np.zeros(3 * count),
                             np.zeros(3 * count + 1), np.full(known, 0.01), languages)
    texts = [np.frombuffer(r["pieces"], "<u2").reshape(-1, 2) for r in sample]
    lengths = np.array([len(t) for t in texts])
    table, filters = _start(np.concatenate(texts).astype(np.int64), np.repeat(np.arange(len(texts)), lengths), toxic, size, count, rng)
    top = np.append(rng.normal(0, 0.1, 3 * count), 0.0)
    top[[0, count, 2 * count]] += 1
    model = ToxicityModel(table, filters, np.zeros(3 * count, np.float32), top, np.zeros(known), languages)
    model._training = True
    for step in range(passes):
        order = rng.permutation(len(texts))
        for i in range(0, len(texts), 32):
            _step(model, [texts[j] for j in order[i:i + 32]], toxic[order[i:i + 32]], 0.1 / (1 + step))
    model._training = False
    trained = np.zeros((known, 2))
    np.add.at(trained, (np.array([r["lang"] for r in sample]), toxic), 1)
    # scored before they meet their labels: a join of large tables then shuffles numbers, not texts
    counts = np.zeros((2, known * BINS), np.int64)
    for mark, place, n in with_labels(_places(given, model)).where(~chosen).groupBy("label", "place").count().collect():
        counts[mark, place] = n
    model.thresholds = _thresholds(counts.reshape(2, known, BINS).swapaxes(0, 1), trained)
    return model


def _places(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows with ``place``, the bin of their logit among those of their language, instead of ``text``."""
    rest = [f for f in rows.schema if f.name != "text"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            language, _, _ = model.languages.predict(batch.column("text"))
            z = model.logits(*word_pieces(batch.column("text")))
            bins = np.clip((z + REACH) * (BINS / (2 * REACH)), 0, BINS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), pa.array(language * BINS + bins)],
                                             [*(f.name for f in rest), "place"])

    return rows.mapInArrow(place, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in rest), "place long"]))


def _thresholds(counts: np.ndarray, trained: np.ndarray, least: int = 5) -> np.ndarray:
    """The best threshold of each language, or that of all languages with under ``least`` texts of a label.

    ``counts`` has the texts that the network did not learn from by language, label and
    bin, ``trained`` the others by language and label.
    """
    held = counts.sum(2)
    weighted = counts * (1 + trained / np.maximum(held, 1))[:, :, None]
    clean, toxic = trained.sum(0) / (trained + held).sum(0)
    overall = np.log(toxic / clean)  # undoes the sample's share of toxic texts
    if held.sum(0).min() >= least:
        overall = best_threshold(weighted.sum(0))
    return np.array([best_threshold(w) if n.min() >= least else overall for w, n in zip(weighted, held)])


def _step(model: ToxicityModel, texts: list[np.ndarray], toxic: np.ndarray, rate: float) -> None:
    """One step of gradient descent; only the windows that won a pool pass a gradient on."""
    pieces, first = np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    out, at, vectors = model.pooled(pieces, first)
    active = np.maximum(out + model.bias, 0)
    z = active @ model.top[:-1] + model.top[-1]
    error = toxic - 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    back = (error[:, None] * model.top[None, :-1] * (active > 0)).astype(np.float32)
    model.top[:-1] += rate * (active.T @ error) / len(texts)
    model.top[-1] += rate * error.mean()
    model.bias += rate * back.mean(0)
    count = model.filters[0].shape[1]
    for k, width in enumerate(WIDTHS):
        rows = np.flatnonzero(np.diff(first) >= width)
        for f in range(count):
            g, where = back[rows, k * count + f], at[rows, k * count + f]
            used = g != 0
            g, where = g[used, None] * rate, where[used]
            for j in range(width):
                column = j * count + f
                old = model.filters[k][:, column].copy()
                model.filters[k][:, column] += (g * vectors[where + j]).sum(0) / len(texts)
                for p in (0, 1):
                    np.add.at(model.table, pieces[where + j, p], g * old)


def best_threshold(counts: np.ndarray) -> float:
    """The threshold with the fewest errors, midway in the widest such gap, from the weight of clean and toxic texts in each bin."""
    clean, toxic = counts
    used = np.flatnonzero(clean + toxic)
    errors = np.append(0, np.cumsum(toxic[used])) + np.append(np.cumsum(clean[used][::-1])[::-1], 0)
    spare = 2 * BINS // (2 * REACH)  # two logits
    edges = np.concatenate([[used[0] - spare], used, [used[-1] + spare]]) + 0.5
    gaps = np.where(errors <= errors.min() + 1e-6, np.diff(edges), -1)
    i = int(gaps.argmax())
    return float((edges[i] + edges[i + 1]) / 2 * (2 * REACH / BINS) - REACH)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from one half on) for every row.

    Null and empty texts are scored as texts without words; equal texts get equal
    scores; an empty table gives an empty one; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            s = model.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(s, pa.float64()), pa.array((s >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double, predicted int")
