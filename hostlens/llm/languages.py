"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. One linear classifier per bit predicts it
from byte trigrams; the language whose codeword loses least, each bit weighed by how
reliable it is for that language, wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.common import sample_by_class, slices
from hostlens.llm.words import text_bytes

BUCKETS = 4096
UNKNOWN = "und"
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


def codewords(languages: int, bits_per_log: int = 10, draws: int = 200) -> np.ndarray:
    """One row of +1/-1 for each language; no column is constant.

    Up to six languages get every distinct split of them; more get the random code
    with the largest smallest distance of ``draws`` tries.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 6:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=languages - 1) if -1 in rest], float).T
    rng, best, widest = np.random.default_rng(0), None, -1.0
    bits = int(np.ceil(bits_per_log * np.log2(languages)))
    for _ in range(draws):
        code = rng.choice([-1.0, 1.0], (languages, bits))
        apart = (bits - code @ code.T) / 2 + np.eye(languages) * bits
        if apart.min() > widest and (np.abs(code.sum(0)) < languages).all():
            best, widest = code, apart.min()
    return best


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the lower-cased bytes of each text (its last two reach past its end), and where texts start."""
    data, offsets = text_bytes(texts, lower=True)
    data = _LETTERS[data].astype(np.uint32)
    n = int(offsets[-1])
    code = data[:n] | (data[1:n + 1] << 8) | (data[2:n + 2] << 16)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(20), offsets


@dataclass
class LanguageModel:
    """Fitted classifiers; ``weights`` has a column for each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        codes, offsets = trigrams(texts)
        sizes = np.diff(offsets)
        out = np.zeros((len(sizes), self.weights.shape[1]))
        full = sizes > 0
        if full.any():
            out[full] = np.add.reduceat(self.weights[codes], offsets[:-1][full], axis=0) / sizes[full, None]
        return out + self.bias

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Loss of every codeword for each row of bit margins."""
        each = np.logaddexp(0, -margins[:, None, :] * self.code[None])
        return (each * self.trust[None]).sum(2)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the nearest language, its share of the evidence (0 to 1) and its lead over the next one."""
        if len(self.languages) < 2:
            return np.zeros(len(texts), int), np.full(len(texts), float(len(self.languages))), np.ones(len(texts))
        loss = self.losses(self.margins(texts))
        ordered = np.sort(loss, 1)
        odds = np.exp(ordered[:, :1] - ordered)
        return loss.argmin(1), 1 / odds.sum(1), ordered[:, 1] - ordered[:, 0]


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  sample_rows: int = 1600, passes: int = 200) -> LanguageModel:
    """Fit on about ``sample_rows`` labelled rows, spread evenly over the languages.

    Rows without a language or a text are not used. Without any usable row the model
    knows no language.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang"))
    known = max(1, rows.select("lang").distinct().count())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            codes, offsets = trigrams(batch.column("text"))
            shares = [(np.bincount(codes[a:b], minlength=BUCKETS) / max(1, b - a)).astype("<f4").tobytes()
                      for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(shares, pa.binary())], ["lang", "shares"])

    sample = sample_by_class(rows, "lang", "id", sample_rows // known).mapInArrow(count, "lang string, shares binary").collect()
    languages = sorted({r["lang"] for r in sample})
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((BUCKETS, 1), np.float32), np.zeros(1), np.ones((len(languages), 1)))
    x = np.stack([np.frombuffer(r["shares"], "<f4") for r in sample])
    label = np.array([languages.index(r["lang"]) for r in sample])
    scale = 1 / (x.std(0) + 1e-4)
    mean = x.mean(0)
    x = (x - mean) * scale
    target = code[label].astype(np.float32)
    balance = ((1 / np.bincount(label))[label, None] / len(languages)).astype(np.float32)
    w, b = np.zeros((BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    rate = np.float32(4.0 / np.sqrt(BUCKETS))
    for _ in range(passes):
        pull = target * balance / (1 + np.exp(np.clip(target * (x @ w + b), -30, 30)))
        w += rate * (x.T @ pull - 1e-3 * w)
        b += rate * pull.sum(0)
    right = (np.sign(x @ w + b) == target).astype(float)
    trust = np.stack([right[label == i].mean(0) for i in range(len(languages))]) + 1e-3
    weights = w * scale[:, None]
    return LanguageModel(languages, code, weights.astype(np.float32), b - mean @ weights,
                         trust * code.shape[1] / trust.sum(1, keepdims=True))


def identify_languages(docs: DataFrame, model: LanguageModel, least_lead: float = 0.5,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (two languages nearly level) for every row.

    A text without any letter, empty and null ones included, is ``und`` with score 0,
    and so is every text if the model knows no language. Equal texts get equal
    answers; an empty table gives an empty one; other columns are ignored.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            text = pc.fill_null(batch.column("text"), "")
            best, score, lead = model.predict(text)
            none = ~pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False) | (not model.languages)
            best[none], score[none] = len(names) - 1, 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score, pa.float64()),
                 pa.array((lead < least_lead) & ~none)], ["doc_id", "lang_pred", "score", "ambiguous"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
