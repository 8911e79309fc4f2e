import random

from pyspark.sql import functions as F

import corpus_pipeline

from .conftest import made_up


def test_all_stages_treat_odd_rows_as_others(spark, tmp_path):
    """Made-up documents in which the word ``vile`` stands for toxic text; a third of the rows has no id, some come twice."""
    rng = random.Random(6)
    item, passage = made_up(rng, 30), made_up(rng, 45)
    rows, labels = [], []
    for i in range(400):
        text = made_up(rng, 40, 800)
        if i % 8 == 0:
            text = " ".join(w if k % 4 else "vile" for k, w in enumerate(text.split()))
        labels.append((i, int(i % 8 == 0)))
        rows.append((i, text))
    plain = [made_up(rng, 60, 800) for _ in range(6)]
    odd = [plain[0] + " " + item, plain[1] + " " + passage, passage + " " + plain[2], plain[3], None, "", plain[4] + " vile" * 40]
    rows += [(None, t) for t in odd] + [(1000 + i, t) for i, t in enumerate(odd)] + [(2000, plain[5])] * 3 + [(None, plain[5] + " x")] * 2
    docs = spark.createDataFrame([(i, t, "en", "s", 1, 7) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, _row int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item), (1, "x")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, t) for i, t in labels], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path)).persist()
        assert left.columns == docs.columns
        texts = [r["text"] for r in left.collect() if r["text"]]
        if name == "toxicity":
            assert sum("vile" in t for t in texts) <= 2 and len(texts) > 350
        if name == "near_duplicates":
            assert sum(t.startswith(plain[5]) for t in texts) == 1 and sum(t == plain[3] for t in texts) == 1
    assert not any(item in t or passage in t for t in texts)
    assert plain[1] in texts and plain[2] in texts and plain[3] in texts
    packed = corpus_pipeline.STAGES[-1][1](spark, left, str(tmp_path))
    assert packed.select("doc_id", "start").count() == left.count()
    assert corpus_pipeline.run(spark, str(tmp_path)).agg(F.sum("length")).first() == packed.agg(F.sum("length")).first()
