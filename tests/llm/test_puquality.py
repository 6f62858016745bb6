"""Quality learned without any bad example.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cdnpulse.llm import puquality

SCHEMA = "doc_id long, text string, score string, positive string, key string"


def _corpus(spark, n=1500):
    random.seed(8)
    words = [f"{a}{b}" for a in ("mar", "tol", "ves", "lin") for b in ("ka", "do", "ser", "minu", "pi")]
    rows = []
    for k in range(n):
        text = [random.choice(words) for _ in range(random.randrange(30, 90))]
        if k % 4 == 0:  # one bad text in four: shouting, or one word over and over
            text = [w.upper() + "!!" for w in text] if k % 8 else [w for w in text[:4] for _ in range(15)]
        rows.append((k, " ".join(text), "s", "p", "k"))
    return spark.createDataFrame(rows, SCHEMA)


def test_unseen_bad_texts_are_told_from_good_ones(spark):
    docs = _corpus(spark)
    learn = docs.where("doc_id % 3 > 0")
    model = puquality.learn_quality(learn, learn.where("doc_id % 4 > 0 and doc_id % 5 = 0").select("doc_id"))
    assert 0.65 < model.prior < 0.85
    scored = docs.where("doc_id % 3 = 0").select("doc_id", puquality.quality_score(F.col("text"), model).alias("score")).collect()
    right = sum((r.score >= 0.5) == (r.doc_id % 4 > 0) for r in scored)
    assert right > 0.97 * len(scored)


def test_odd_rows_and_tables_without_examples(spark):
    odd = spark.createDataFrame([(1, None, "", "", ""), (2, "", "", "", ""), (None, "no id", "", "", ""), (3, "same", "", "", ""),
                                 (3, "same", "", "", ""), (4, " \n ", "", "", ""), (5, "x" * 300_000, "", "", ""), (6, "long " * 60_000, "", "", "")], SCHEMA)
    for docs, good in ((odd, odd.select("doc_id")), (odd, odd.select("doc_id").limit(0)), (odd.limit(0), odd.select("doc_id"))):
        model = puquality.learn_quality(docs, good)
        scores = [r.score for r in odd.select(puquality.quality_score(F.col("text"), model).alias("score")).collect()]
        assert len(scores) == 8 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert set(scores) == {0.5}
