import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hostlens.llm import language_model, languages, toxicity

from .conftest import made_up


def test_codewords_are_apart():
    for n in (2, 4, 6, 30):
        code = languages.codewords(n)
        distance = (code.shape[1] - code @ code.T) / 2 + np.eye(n) * 99
        assert distance.min() >= {2: 1, 4: 4, 6: 16}.get(n, 8)
        assert (np.abs(code.sum(0)) < n).all()


def test_languages_and_toxicity_on_held_out_rows(spark):
    """Two made-up languages by their letters; made-up insults start with "zz"."""
    rng, rows = random.Random(1), []
    for i in range(600):
        text = made_up(rng, rng.randrange(5, 80), letters=("abcdefghij", "klmnopqrst")[i % 2])
        toxic = rng.random() < 0.3
        if toxic:
            text += f" zzqu{rng.choice('abc')} " + made_up(rng, 4, letters=("abcdefghij", "klmnopqrst")[i % 2])
        rows.append((i, text, ("aa", "kk")[i % 2], int(toxic)))
    rows += [(1000, None, "aa", 0), (1001, "", None, None), (1002, "12 !?", "kk", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    learn = F.col("doc_id") % 3 != 0
    model = languages.fit_languages(docs.where(learn))
    found = {r.doc_id: r for r in languages.identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows[:600])
    assert [found[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    classifier = toxicity.fit_toxicity(docs.where(learn), model)
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, classifier).collect()}
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored.values())
    held = [i for i in range(0, 600, 3)]
    assert np.mean([scored[i].predicted == rows[i][3] for i in held]) > 0.95
    assert scored[1000].predicted == scored[1001].predicted == 0


def test_toxicity_thresholds_follow_the_share_of_toxic_texts(spark):
    """Made-up labels: a third of the texts with "zzqu" are toxic, so calling them all toxic errs more often than calling none."""
    rng, rows = random.Random(2), []
    for i in range(6000):
        odd = i % 10 == 0
        rows.append((i, made_up(rng, 8, vocabulary=30) + " zzqu" * odd, "aa", int(odd and i % 30 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    classifier = toxicity.fit_toxicity(docs, languages.fit_languages(docs), per_class=100)
    scored = toxicity.score_toxicity(docs, classifier).join(docs, "doc_id")
    assert scored.where("predicted <> toxic").count() <= 1.1 * sum(r[3] for r in rows)


def test_models_without_anything_to_learn(docs, no_docs):
    nothing = languages.fit_languages(no_docs)
    assert {r.lang_pred for r in languages.identify_languages(docs, nothing).collect()} == {"und"}
    model = toxicity.fit_toxicity(no_docs.withColumn("toxic", F.lit(1)), nothing)
    assert {r.predicted for r in toxicity.score_toxicity(docs, model).collect()} == {0}


def test_base_scores_and_counts(docs, texts, no_docs):
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 4 for w in ws)
    total = sum(counts.values())
    rows = language_model.score_documents(docs, F.col("doc_id") % 4 != 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ws = words[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert language_model.score_documents(no_docs, F.lit(True)).count() == 0


def test_network_learns_order():
    """Words that follow one another in a fixed order become nearly certain."""
    counts = np.full(8, 100)
    vocabulary = language_model.Vocabulary(np.arange(8, dtype=np.uint64), np.arange(8), counts, np.zeros(language_model.RARE), 800, 8)
    model = language_model.RecurrentModel(vocabulary, class_size=4)
    texts = [np.arange(20 + i % 5) % 8 for i in range(200)]
    before = model.score(np.concatenate(texts), np.array([len(t) for t in texts])).sum()
    for _ in range(6):
        model.fit(texts)
    together = model.score(np.concatenate(texts), np.array([len(t) for t in texts]))
    assert together.sum() > before / 4
    assert np.allclose(together[:3], [model.score(t, np.array([len(t)]))[0] for t in texts[:3]], atol=1e-3)


def test_long_texts_are_learned_to_their_end(spark):
    """A made-up text whose order only shows after its first 20,000 words."""
    circle = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(0, made_up(random.Random(3), 20_000) + f" {circle}" * 1500), (1, f"{circle} " * 20)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") == 0).collect()}
    assert found[1].score > found[1].base_score / 2


def test_score_equals_a_plain_loop():
    """One word at a time, straight from the equations of a gated recurrent unit and a softmax over classes, then words."""
    rng = np.random.default_rng(2)
    vocabulary = language_model.Vocabulary(np.arange(10, dtype=np.uint64), np.arange(10), np.arange(10, 0, -1), np.arange(48), 900, 60)
    model = language_model.RecurrentModel(vocabulary, size=5, class_size=4)
    model.p = {k: rng.normal(0, 0.5, v.shape).astype(np.float32) for k, v in model.p.items()}
    texts = [rng.integers(0, 58, n) for n in (1, 7, 30, 2)]
    sigmoid, softmax = lambda x: 1 / (1 + np.exp(-x)), lambda x: np.exp(x) / np.exp(x).sum()
    p, expected = model.p, []
    for text in texts:
        h, before, total = np.zeros(5), model.start, 0.0
        for code in text:
            x, s = p["input"][before] + p["bias"], h @ p["state"]
            update, reset = sigmoid(x[:5] + s[:5]), sigmoid(x[5:10] + s[5:10])
            h = update * h + (1 - update) * np.tanh(x[10:] + reset * s[10:])
            group = code // 4 if code < 10 else 3 + code - 10
            total += math.log(softmax(h @ p["class"] + p["class_bias"])[group])
            if code < 10:
                total += math.log(softmax(h @ p["word"][group] + p["word_bias"][group])[code % 4])
            before = code
        expected.append(total)
    found = model.score(np.concatenate(texts), np.array([len(t) for t in texts]))
    assert np.allclose(found, expected, rtol=1e-4)


def test_rows_that_come_twice_or_have_no_id_are_scored_each(spark, docs):
    """Two files with the same rows, and rows without ids."""
    again = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = language_model.score_documents(again, F.lit(True)).collect()
    count = docs.count()
    assert Counter(r.doc_id for r in rows) == Counter({None: count} | {i: 2 for i in range(count)})
    of = lambda i: {round(r.base_score, 6) for r in rows if r.doc_id == i}
    assert all(len(of(i)) == 1 for i in range(count))
