import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id long, count long, band string"


def made_up(rng, words, vocabulary=4000, letters="abcdefghij"):
    """Invented words for tests."""
    return " ".join("".join(letters[int(d)] for d in str(rng.randrange(vocabulary))) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with copies, near copies, a shared passage, and odd rows; ids are places in the list."""
    rng = random.Random(5)
    base = [made_up(rng, n) for n in (300, 200, 120, 90, 60, 40, 34, 35, 12, 5, 4, 1)]
    near = base[0].split()
    near[150] = "changed"
    passage = made_up(rng, 50)
    return [*base, base[1], base[1], base[6], base[7], " ".join(near), f"{made_up(rng, 30)}\n{passage} {made_up(rng, 20)}",
            f"{passage}\t{made_up(rng, 3)}", None, None, "", "", "  \n ", "a b " * 60, made_up(rng, 30_000), "Äé ß x \x1f y", "x" * 5000]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns of their own names that operators use inside."""
    return spark.createDataFrame([(i, t, "en", "s", None, 1, 2, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
