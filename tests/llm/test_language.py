"""Language identification: kernels against n-gram sets, held-out accuracy, odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from driftwood.llm import language

DOCS = "doc_id long, text string, lang string, score int, predicted string"


def test_kernel_counts_shared_ngrams():
    def grams(text):
        return {text[i:i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}

    a, b = "the cat sat on the mat", "that hat is on the rat"
    rows = language.normalised(language.presence([a, b.upper(), None, ""]))
    shared = len(grams(a) & grams(b)) / np.sqrt(len(grams(a)) * len(grams(b)))
    assert abs(rows[0] @ rows[1] - shared) < 0.02
    assert not rows[2:].any()


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    model = language.fit(docs.where("doc_id % 3 != 0"), per_language=60)
    held = language.predict(docs.where("doc_id % 3 = 0"), model)
    right = held.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.97


def test_odd_rows(spark):
    rows = [(1, None, "en", 1, "p"), (1, "", "en", 1, "p"), (2, "12 %%", None, 1, "p"), (None, "the cat", "en", 1, "p"),
            (3, "x" * 200_000, "zz", None, None), (4, "the cat", "en", 1, "p"), (5, "Привет мир", "ru", 2, "q")]
    docs = spark.createDataFrame(rows, DOCS)
    out = language.predict(docs, language.fit(docs))
    assert out.columns == ["doc_id", "text", "lang", "predicted", "lang_pred", "score"]
    got = {(r.text or "")[:4]: (r.lang_pred, r.predicted) for r in out.collect()}
    assert got == {"": ("und", "p"), "12 %": ("und", "p"), "the ": ("en", "p"), "xxxx": ("zz", None), "Прив": ("ru", "q")}
    none = docs.limit(0)
    assert {r.lang_pred for r in language.predict(docs, language.fit(none)).collect()} == {"und"}
    assert language.predict(none, language.fit(docs)).count() == 0
