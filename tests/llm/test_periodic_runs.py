import hashlib
import random
from fractions import Fraction

import numpy as np

from hostlens.llm.periodic_runs import PRIME, ROOT, find_in_line, find_runs, summarise_runs, transform


def plain_runs(words):
    """Start, length and period of all runs, by comparing every word with the ones after it."""
    found, n = [], len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q) and not any(
                    all(words[k] == words[k + p] for k in range(i, j + q - p)) for p in range(1, q)):
                found.append((i, j + q - i, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_line(rng):
    words = []
    for _ in range(rng.randrange(1, 7)):
        own = [rng.randrange(rng.choice([2, 3, 60])) for _ in range(rng.randrange(1, 40))]
        words += (own * 9)[:rng.randrange(1, 5 * len(own) + 20)]
    return words


def test_transform_is_a_discrete_fourier_transform():
    p = int(PRIME)
    x = np.random.default_rng(0).integers(0, p, (3, 16)).astype(np.uint64)
    root = pow(ROOT, (p - 1) // 16, p)
    plain = [[sum(int(v) * pow(root, i * k, p) for i, v in enumerate(row)) % p for k in range(16)] for row in x]
    assert transform(x).tolist() == plain
    assert (transform(transform(x), inverse=True) == x).all()


def test_runs_of_a_line_equal_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        words = made_up_line(rng)
        found = sorted(find_in_line(np.array(words + [1000], np.uint64), len(words)), key=lambda r: (r[0], r[2]))
        assert [(a, b - a, q) for a, b, q in found] == plain_runs(words)


def test_documents_equal_brute_force(spark, texts, no_docs):
    rng = random.Random(3)
    made = [*(t if t is None or len(t) < 9000 else t[:9000] for t in texts), *("\t".join(f"ä{w}" for w in made_up_line(rng)) for _ in range(60)),
            "again " * 70_000, "x y " * 11 + "x", "x y " * 12]
    docs = spark.createDataFrame([(i, t, 1, [2]) for i, t in enumerate(made)] + [(None, "a " * 30, 1, [2]), (1, "b " * 30, 1, [2])],
                                 "doc_id long, text string, n_words long, runs array<int>").repartition(2)
    found = {(r["doc_id"], r["n_runs"] if r["doc_id"] in (None, 1) else None): r for r in summarise_runs(find_runs(docs)).collect()}
    for i, text in enumerate(made):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 60_000 else [(0, len(words), 1)]
        row = found[i, len(runs) if i == 1 else None]
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        dropped = {k for a, n, q in runs for k in range(a + q, a + n)}
        assert row["n_runs"] == len(runs) and (row["start"], row["length"], row["period"]) == best
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{a},{n},{q}\n" for a, n, q in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(b" ".join(w for k, w in enumerate(words) if k not in dropped)).hexdigest()
    assert found[None, 1]["period"] == 1 and found[1, 1]["length"] == 30
    assert summarise_runs(find_runs(no_docs)).count() == 0
