"""Document log-likelihoods from a gated recurrent language model over words.

The output is factored by class: the most frequent words are split into classes whose
members are predicted from the state, and all rarer words fall into classes by how
often they occur, where a word's share follows from its count. So the model gives a
probability to every text. The network learns from all training texts, each one once,
by truncated backpropagation: in each round, every task trains a copy on its part of the
round's texts, and the copies are averaged. In scoring, the state is carried from the
first word of a text to the last.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.llm.common import saved, slices
from hostlens.llm.words import split_words

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
RARE = 48  # classes of rarer words, by powers of two of their count; the first is for unknown words


def _tokens(docs: DataFrame) -> DataFrame:
    """Groups of texts as one row each: ids, lengths, which ones to learn from, tokens as places in the sorted distinct
    hashes, and training counts of these. ``part`` numbers the groups."""
    names = ["lengths", "learn", "tokens", "hashes", "counts"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            words = split_words(batch.column("text"), lower=True)
            hashes = np.insert(words.hashes, words.first[1:], END)
            lengths = words.counts + 1
            distinct, tokens = np.unique(hashes, return_inverse=True)
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            counts = np.bincount(tokens[np.repeat(learn, lengths)], minlength=len(distinct))
            row = [lengths.astype("<i4"), learn, tokens.astype("<u4"), distinct.astype("<u8"), counts.astype("<u4")]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, batch.num_rows], batch.column("doc_id")), *(pa.array([x.tobytes()]) for x in row)], ["ids", *names])

    return docs.mapInArrow(read, "ids array<long>, " + ", ".join(f"{n} binary" for n in names)).withColumn(
        "part", F.monotonically_increasing_id())


def _requests(groups: DataFrame, bits: int) -> DataFrame:
    """Each group's hashes and counts, cut by the first ``bits`` bits of the hash."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, h, c in zip(*(batch.column(n).to_pylist() for n in ("part", "hashes", "counts"))):
                edges = np.searchsorted(np.frombuffer(h, "<u8") >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
                runs = [(b, i, j) for b, (i, j) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if j > i]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in runs], pa.int32()), pa.array([part] * len(runs), pa.int64()),
                     pa.array([h[8 * i:8 * j] for _, i, j in runs]), pa.array([c[4 * i:4 * j] for _, i, j in runs])],
                    ["range", "part", "hashes", "counts"])

    return groups.select("part", "hashes", "counts").mapInArrow(cut, "range int, part long, hashes binary, counts binary")


def _totals(requests: DataFrame, most_words: int) -> DataFrame:
    """Answers each request with total counts; one more row per range has its most frequent words and a histogram of counts."""
    def answer(rows: list[tuple]) -> pa.RecordBatch:
        hashes = np.concatenate([np.frombuffer(r[2], "<u8") for r in rows])
        distinct, place = np.unique(hashes, return_inverse=True)
        total = np.bincount(place, np.concatenate([np.frombuffer(r[3], "<u4") for r in rows])).astype("<i8")
        ends = np.cumsum([len(r[2]) // 8 for r in rows])
        replies = [total[place[b - len(r[2]) // 8:b]].tobytes() for r, b in zip(rows, ends.tolist())]
        top = np.argsort(-total, kind="stable")[:most_words]
        top = top[total[top] > 0]
        known = total[total > 0]
        bins = np.stack([np.bincount(rare_class(known), minlength=RARE), np.bincount(rare_class(known), known, RARE)]).astype("<i8")
        none = [None] * len(rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows] + [rows[0][0]], pa.int32()), pa.array([r[1] for r in rows] + [None], pa.int64()),
             pa.array(replies + [None], pa.binary()),
             pa.array(none + [distinct[top].view(np.int64).tolist()], pa.list_(pa.int64())),
             pa.array(none + [total[top].tolist()], pa.list_(pa.int64())),
             pa.array(none + [bins.ravel().tolist()], pa.list_(pa.int64()))],
            ["range", "part", "totals", "top", "top_counts", "bins"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch.column(n).to_pylist() for n in ("range", "part", "hashes", "counts"))):
                if rows and row[0] != rows[0][0]:
                    yield answer(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield answer(rows)

    return (requests.repartition("range").sortWithinPartitions("range", "part").mapInArrow(
        read, "range int, part long, totals binary, top array<long>, top_counts array<long>, bins array<long>"))


def rare_class(counts: np.ndarray) -> np.ndarray:
    """0 for a count of 0, else one more than the power of two below it."""
    return np.where(counts > 0, np.minimum(np.log2(np.maximum(counts, 1)).astype(np.int64) + 1, RARE - 1), 0)


@dataclass
class Vocabulary:
    """``words`` are the sorted hashes of the frequent words and ``rank`` their places by frequency.

    A token's code is its rank, or ``len(words)`` plus its rare class; ``rare`` is the
    number of counted words in each rare class.
    """

    words: np.ndarray
    rank: np.ndarray
    counts: np.ndarray
    rare: np.ndarray
    tokens: int
    distinct: int

    def codes(self, hashes: np.ndarray, totals: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        known = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        return np.where(known, self.rank[at] if len(self.words) else 0, len(self.words) + rare_class(totals))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


class RecurrentModel:
    """Gated recurrent unit over word codes with a class-factored output."""

    def __init__(self, vocabulary: Vocabulary, size: int = 24, class_size: int = 32, seed: int = 3):
        self.vocabulary, self.size, self.class_size = vocabulary, size, class_size
        rng, words = np.random.default_rng(seed), len(vocabulary.words)
        self.frequent = -(-words // class_size)
        mass = np.zeros(self.frequent * class_size)
        mass[:words] = vocabulary.counts
        # all but the empty classes above the most frequent rare word; unknown words have the first
        rare = vocabulary.rare[:max(np.flatnonzero(vocabulary.rare), default=0) + 1]
        per_class = np.concatenate([mass.reshape(-1, class_size).sum(1), rare]) + 0.5
        inside = np.log(mass.reshape(-1, class_size) + 1e-9) - np.log(per_class[:self.frequent, None])
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.p = {"input": draw(words + RARE, 3 * size), "state": draw(size, 3 * size), "bias": np.zeros(3 * size, np.float32),
                  "class": draw(size, len(per_class)) * 0, "class_bias": np.log(per_class / per_class.sum()).astype(np.float32),
                  "word": draw(self.frequent, size, class_size) * 0, "word_bias": inside.astype(np.float32)}
        self.start = words + RARE - 1  # the code before the first word

    def step(self, codes: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        n = self.size
        x = self.p["input"][codes] + self.p["bias"]
        s = h @ self.p["state"]
        gates = 1 / (1 + np.exp(-(x[:, :2 * n] + s[:, :2 * n])))
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n:] + reset * s[:, 2 * n:])
        return new + update * (h - new), update, reset, new, s[:, 2 * n:]

    def classes(self, codes: np.ndarray) -> np.ndarray:
        words = len(self.vocabulary.words)
        return np.where(codes < words, codes // self.class_size, codes - words + self.frequent)

    def log_probabilities(self, h: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Of each code's class, and of the word within it where the class is a frequent one."""
        group = self.classes(codes)
        z = h @ self.p["class"] + self.p["class_bias"]
        z -= z.max(1, keepdims=True)
        out = z[np.arange(len(z)), group] - np.log(np.exp(z).sum(1))
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(self.frequent + 1))
        for c in np.flatnonzero(np.diff(edges)):
            rows = order[edges[c]:edges[c + 1]]
            z = h[rows] @ self.p["word"][c] + self.p["word_bias"][c]
            z -= z.max(1, keepdims=True)
            out[rows] += z[np.arange(len(rows)), codes[rows] % self.class_size] - np.log(np.exp(z).sum(1))
        return out

    def fit(self, texts: list[np.ndarray], streams: int = 256, window: int = 16, rate: float = 0.03) -> None:
        """Texts are laid end to end in parallel streams; each window's gradient stops at its start, the state goes on.

        There are at most ``streams``, and fewer where texts are too short for 200 windows of them.
        """
        if not texts:
            return
        line = np.concatenate([np.concatenate([[self.start], t]) for t in texts])
        streams = min(streams, max(8, len(line) // (200 * window)))
        steps = max(-(-len(line) // streams), 2)
        line = np.resize(line, streams * steps).reshape(streams, steps).T
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        h = np.zeros((streams, self.size), np.float32)
        for done, a in enumerate(range(0, steps - 1, window), 1):
            h, gradient = self._window(line[a:a + window + 1], h)
            for k, g in gradient.items():  # Adam
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.p[k] -= rate / (1 + done / 500) / (1 - 0.9 ** done) * m / (np.sqrt(v / (1 - 0.99 ** done)) + 1e-6)

    def _window(self, codes: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        n, trace, p = self.size, [], self.p
        for now in codes[:-1]:
            before = h * (now != self.start)[:, None]  # a new text starts from nothing
            h, *gates = self.step(now, before)
            trace.append((now, before, *gates, h))
        states, target = np.concatenate([t[-1] for t in trace]), codes[1:].ravel()
        use = target != self.start
        scale = np.float32(1 / max(use.sum(), 1))
        g = {k: np.zeros_like(v) for k, v in p.items()}
        group = np.where(use, self.classes(target), 0)
        error = _softmax(states @ p["class"] + p["class_bias"])
        error[np.arange(len(error)), group] -= 1
        error *= use[:, None] * scale
        g["class"], g["class_bias"] = states.T @ error, error.sum(0)
        back = error @ p["class"].T
        order = np.argsort(np.where(use, group, len(p["class_bias"])), kind="stable")
        edges = np.searchsorted(group[order[:use.sum()]], np.arange(self.frequent + 1))
        for c in np.flatnonzero(np.diff(edges)):
            rows = order[edges[c]:edges[c + 1]]
            own = states[rows]
            error = _softmax(own @ p["word"][c] + p["word_bias"][c])
            error[np.arange(len(rows)), target[rows] % self.class_size] -= 1
            error *= scale
            g["word"][c], g["word_bias"][c] = own.T @ error, error.sum(0)
            back[rows] += error @ p["word"][c].T
        back, later = back.reshape(len(trace), -1, n), 0
        dx, ds = np.empty((2, len(trace), back.shape[1], 3 * n), np.float32)
        for i in range(len(trace) - 1, -1, -1):
            now, before, update, reset, new, inner, _ = trace[i]
            dh = back[i] + later
            dnew = dh * (1 - update) * (1 - new * new)
            dx[i, :, :n] = dh * (before - new) * update * (1 - update)
            dx[i, :, n:2 * n] = dnew * inner * reset * (1 - reset)
            dx[i, :, 2 * n:] = dnew
            ds[i, :, :2 * n], ds[i, :, 2 * n:] = dx[i, :, :2 * n], dnew * reset
            later = (dh * update + ds[i] @ p["state"].T) * (now != self.start)[:, None]
        dx, seen = dx.reshape(-1, 3 * n), codes[:-1].ravel()
        g["bias"] = dx.sum(0)
        g["state"] = np.concatenate([t[1] for t in trace]).T @ ds.reshape(-1, 3 * n)
        order = np.argsort(seen, kind="stable")
        first = np.flatnonzero(np.diff(seen[order], prepend=-1))
        g["input"][seen[order[first]]] = np.add.reduceat(dx[order], first)
        return h, {k: np.clip(v, -1, 1) for k, v in g.items()}

    def score(self, codes: np.ndarray, lengths: np.ndarray, rows: int = 16384) -> np.ndarray:
        """Natural log-probability of each text's codes; all texts go side by side, longest first."""
        order = np.argsort(-lengths, kind="stable")
        first = (np.cumsum(lengths) - lengths)[order]
        sizes, out = lengths[order], np.zeros(len(lengths))
        h = np.zeros((len(order), self.size), np.float32)
        now = np.full(len(order), self.start)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = 0
        alive = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), side="left")
        for t, n in enumerate(alive.tolist()):
            h = self.step(now[:n], h[:n])[0]
            now = codes[first[:n] + t]
            held.append((h, now))
            waiting += n
            if waiting >= rows or t == len(alive) - 1:
                logs = self.log_probabilities(np.concatenate([x for x, _ in held]), np.concatenate([c for _, c in held]))
                text = np.concatenate([np.arange(len(c)) for _, c in held])
                out += np.bincount(text, logs, len(out))
                held, waiting = [], 0
        result = np.empty(len(out))
        result[order] = out
        return result


def _coded(groups: DataFrame, replies: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each group's codes, and per text what doesn't depend on the network: ``n_known``, ``base`` and ``inside``.

    ``inside`` is the log-probability of the rare words within their classes.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary
        for batch in batches:
            for i in range(batch.num_rows):  # one at a time, as rows are large
                row = batch.slice(i, 1)
                get = lambda name, kind: np.frombuffer(row.column(name)[0].as_buffer(), kind)
                totals = np.frombuffer(b"".join(r["totals"] for r in row.column("replies")[0].as_py()), "<i8")
                lengths, tokens, codes = get("lengths", "<i4").astype(np.int64), get("tokens", "<u4"), v.codes(get("hashes", "<u8"), totals)
                base = np.log10((totals + 0.5) / (v.tokens + 0.5 * (v.distinct + 1)))
                rare = (codes >= len(v.words)) & (totals > 0)
                inside = np.where(rare, np.log(np.maximum(totals, 1) / np.maximum(v.rare[rare_class(totals)], 1)), 0)
                first = np.cumsum(lengths) - lengths
                by_text = [np.add.reduceat(x[tokens], first) for x in ((totals > 0).astype(np.int64), base, inside)]
                yield pa.RecordBatch.from_arrays(
                    [*(row.column(c) for c in ("part", "ids", "lengths", "learn")), *(pa.ListArray.from_arrays([0, len(x)], pa.array(x)) for x in by_text),
                     pa.array([codes[tokens].astype("<u2").tobytes()])],
                    ["part", "ids", "lengths", "learn", "n_known", "base", "inside", "codes"])

    return groups.select("part", "ids", "lengths", "learn", "tokens", "hashes").join(replies, "part").mapInArrow(
        encode, "part long, ids array<long>, lengths binary, learn binary, n_known array<long>, base array<double>, inside array<double>, codes binary")


def _train(model: RecurrentModel, coded: DataFrame, rounds: int, groups_per_task: int) -> None:
    """Each round learns from its own share of the groups, so that every text is learned from once.

    Its tasks train a copy of the model each; the copies' mean, by tokens, is the next model.
    """
    spark = coded.sparkSession
    names, sizes = list(model.p), [v.size for v in model.p.values()]
    schema = "part long, tokens long, total binary"
    texts = coded.select("part", "lengths", "learn", "codes", F.pmod(F.xxhash64("part"), F.lit(rounds)).alias("round"))
    groups = {r[0]: r[1] for r in texts.groupBy("round").count().collect()}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tokens, total = None, 0, np.zeros(sum(sizes))
        for batch in batches:
            for p, n, t in zip(*(c.to_pylist() for c in batch.columns)):
                part, tokens, total = p, tokens + n, total + np.frombuffer(t)
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([tokens]), pa.array([total.tobytes()])], ["part", "tokens", "total"])

    for step in sorted(groups):
        shared = spark.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], rate: float = 0.03 / (1 + step / 2)) -> Iterator[pa.RecordBatch]:
            part, own = None, []
            for batch in batches:
                for part, lengths, chosen, codes in zip(*(c.to_pylist() for c in batch.columns)):
                    every = np.split(np.frombuffer(codes, "<u2").astype(np.int64), np.cumsum(np.frombuffer(lengths, "<i4"))[:-1])
                    own += [t for t, use in zip(every, np.frombuffer(chosen, bool)) if use]
            if own:
                trained, tokens = copy.deepcopy(shared.value), sum(map(len, own))
                trained.fit(own, rate=rate)
                total = np.concatenate([v.ravel() for v in trained.p.values()]).astype(float) * tokens
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([tokens]), pa.array([total.tobytes()])], ["part", "tokens", "total"])

        tasks = max(1, round(groups[step] / groups_per_task))
        sums = (texts.filter(F.col("round") == step).drop("round").repartition(tasks).sortWithinPartitions("part").mapInArrow(learn, schema))
        while tasks > 16:  # the driver gets few sums, however many copies there are
            tasks = -(-tasks // 16)
            sums = sums.repartition(tasks).sortWithinPartitions("part").mapInArrow(add, schema)
        sums = sorted(sums.collect(), key=lambda r: r["part"])
        if sums:
            mean = sum(np.frombuffer(r["total"]) for r in sums) / sum(r["tokens"] for r in sums)
            for name, values in zip(names, np.split(mean.astype(np.float32), np.cumsum(sizes)[:-1])):
                model.p[name] = values.reshape(model.p[name].shape)


def score_documents(docs: DataFrame, learn: Column, most_words: int = 2048, rounds: int = 3, groups_per_task: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-probability (base 10) of every whole text, learned from the rows where ``learn`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known``, ``train_tokens``,
    ``base_score`` (words drawn by their smoothed counts) and ``score`` (the model's).
    Counts and network learn from all of these rows; a task trains on
    ``groups_per_task`` groups of about 2 MB of text. Null and empty texts are an end alone;
    without any text to learn from all tokens are unknown; repeated rows and rows with a
    null id are scored each; an empty table gives an empty one; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    groups = saved(_tokens(rows))
    bits = int(np.ceil(np.log2(2 * int(spark.conf.get("spark.sql.shuffle.partitions")))))
    answers = saved(_totals(_requests(groups, bits), most_words))
    about = answers.where(F.col("part").isNull())
    top = (about.select(F.explode(F.arrays_zip("top", "top_counts")).alias("w")).select("w.*")
           .orderBy(F.desc("top_counts"), "top").limit(most_words).collect())
    bins = np.zeros((2, RARE), np.int64)
    for r in about.select(F.posexplode("bins")).groupBy("pos").agg(F.sum("col")).collect():
        bins.ravel()[r[0]] = r[1]
    hashes, counts = np.array([r[0] for r in top], np.int64).view(np.uint64), np.array([r[1] for r in top], np.int64)
    order = np.argsort(hashes)
    vocabulary = Vocabulary(hashes[order], order, counts, bins[1] - np.bincount(rare_class(counts), counts, RARE),
                            int(bins[1].sum()), int(bins[0].sum()))
    replies = answers.where(F.col("part").isNotNull()).groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("range", "totals"))).alias("replies"))
    coded = saved(_coded(groups, replies, vocabulary))
    model = RecurrentModel(vocabulary)
    _train(model, coded, rounds, groups_per_task)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        rows = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
        while some := list(islice(rows, groups_per_task)):  # a few groups at once, as texts go side by side
            ids, known, base, inside = (pa.concat_arrays([r.column(c)[0].values for r in some]) for c in ("ids", "n_known", "base", "inside"))
            lengths, codes = (np.concatenate([np.frombuffer(r.column(c)[0].as_buffer(), kind) for r in some]).astype(np.int64)
                              for c, kind in (("lengths", "<i4"), ("codes", "<u2")))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(lengths), known, pa.array(np.full(len(ids), model.vocabulary.tokens)), base,
                 pa.array((model.score(codes, lengths) + inside.to_numpy()) / np.log(10))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return coded.select("ids", "lengths", "n_known", "base", "inside", "codes").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
