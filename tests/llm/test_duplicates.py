import hashlib
import random
import re
from collections import Counter

import numpy as np

import corpus_pipeline
from hostlens.llm import near_duplicates, repeats
from hostlens.llm.near_duplicates import group_near_duplicates, join_links, keep_one_of_each
from hostlens.llm.repeats import cut_repeats, find_repeats

from .conftest import made_up

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_classes(texts, least=0.8):
    """All pairs, by plain similarity of five-word shingles."""
    words = [None if t is None else WORD.findall(t) for t in texts]
    sets = [None if w is None else {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in words]
    classes = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a is not None and sets[j] is not None and len(a & sets[j]) >= least * len(a | sets[j]):
                old, new = classes[i], classes[j]
                classes = [min(old, new) if c in (old, new) else c for c in classes]
    return dict(enumerate(classes))


def test_classes_equal_all_pairs(docs, texts):
    assert dict(map(tuple, group_near_duplicates(docs).collect())) == expected_classes(texts)


def test_single_link_into_a_crowded_band(spark):
    """Made-up texts: a row of neighbours, each similar only to the next few, all in few crowded bands."""
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[i * 4:i * 4 + 100]) for i in range(60)] + [" ".join(words[:100] + [f"end{i}"]) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert dict(map(tuple, group_near_duplicates(docs, block=4).collect())) == expected_classes(texts)


def test_one_of_each_class_stays(docs, texts):
    classes = group_near_duplicates(docs)
    kept = keep_one_of_each(docs, classes)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected_classes(texts).values())


def test_repeated_rows_and_rows_without_an_id_stay_once(spark):
    """Made-up texts; what stays has no copies, so cutting repeats leaves all of it."""
    a, b, c, d = (made_up(random.Random(i), 60) for i in range(4))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (None, f"{c} end"), (3, d), (4, d), (4, d), (5, None), (5, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    found = [tuple(r) for r in kept.collect()]
    left = [r for r in found if r[0] is not None]
    assert sorted(left, key=lambda r: r[0]) == [(1, a), (2, b), (3, d), (5, None)]
    assert len(found) == 5 and {r[1] for r in found if r[0] is None} < {c, f"{c} end"}
    assert cut_repeats(kept, find_repeats(kept)).count() == 5


def test_samples_agree_as_often_as_texts_are_similar():
    sampler = near_duplicates.WeightedSampler(2000)
    a, b = np.arange(0, 90, dtype=np.uint32), np.arange(10, 100, dtype=np.uint32)
    weight = np.log(np.where(np.arange(100) % 2, 1.0, 3.0)).astype(np.float32)
    drawn = [sampler.sample(x, weight[x], np.array([0, len(x)]))[0] for x in (a, b)]
    assert abs((drawn[0] == drawn[1]).mean() - 0.8) < 0.04


def test_links_join_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    assert {r.doc_id: r.class_id for r in join_links(links).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_repeats_equal_brute_force(docs, texts):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    found = {r.doc_id: r for r in find_repeats(docs).collect()}
    assert len(found) == len(texts)
    for i, w in enumerate(words):
        gone = {k for s in range(len(w) - 34) if seen[tuple(w[s:s + 35])] > 1 for k in range(s, s + 35)}
        left = " ".join(x for k, x in enumerate(w) if k not in gone)
        r = found[i]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(gone), hashlib.sha256(left.encode()).hexdigest())
        assert {k for a, b in r.repeats for k in range(a, b)} == gone


def test_cut_texts_keep_columns_and_clean_rows(docs, texts):
    found = find_repeats(docs)
    left = {r.doc_id: r.text for r in cut_repeats(docs, found).collect()}
    for r in found.collect():
        if r.n_removed == 0:
            assert left[r.doc_id] == texts[r.doc_id]
        elif r.n_removed == r.n_words:
            assert r.doc_id not in left
        else:
            assert hashlib.sha256(left[r.doc_id].encode()).hexdigest() == r.kept_sha256


def test_empty_tables(no_docs):
    assert group_near_duplicates(no_docs).count() == 0
    assert find_repeats(no_docs).count() == 0
    assert cut_repeats(no_docs, repeats.find_repeats(no_docs)).columns == no_docs.columns
