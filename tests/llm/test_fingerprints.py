"""I-Match fingerprints against a plain version, and how they tell edits."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from driftwood.llm import fingerprints as fp

DOCS = "doc_id long, text string, known string"


def test_lexicon_is_the_band(spark):
    rows = [(i, f"Common {'half' if i % 2 else ''} own{i}\nOWN{i}", "") for i in range(40)]
    docs = spark.createDataFrame([*rows, (99, None, None)], DOCS)
    lexicon = fp.build_lexicon(docs, low=0.1, high=0.6)
    term = docs.select(fp.terms(F.lit("half"))[0].alias("t")).first().t
    assert len(lexicon) == 1 << fp.TABLE_BITS
    at, bit = term % len(lexicon), 1 << (term >> fp.TABLE_BITS) % fp.BYTE_SLOTS
    assert Counter(lexicon) == {0: len(lexicon) - 1, bit: 1} and lexicon[at] == bit
    assert not any(fp.build_lexicon(docs.limit(0)))


def test_few_other_terms_are_listed(spark):
    def words(start, n):
        return spark.range(start, start + n).select(fp.terms(F.concat(F.lit("w"), "id"))[0].alias("term"))

    docs = spark.createDataFrame([(1, " ".join(f"w{n}" for n in range(36_000)), "")], DOCS)
    table = F.lit(bytearray(fp.build_lexicon(docs, low=0.0, high=1.0)))
    assert words(0, 36_000).where(~fp._listed(table, F.col("term"))).count() == 0
    assert words(36_000, 100_000).where(fp._listed(table, F.col("term"))).count() < 3_000


def test_copies_count_once(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{n}" for n in rng.sample(range(3000), 60)) for _ in range(300)]
    copied, other = texts[0].split(), texts[1].split()
    distinct = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    copies = spark.createDataFrame([(i, texts[0], "") for i in range(300, 450)], DOCS)
    lexicon = fp.build_lexicon(distinct.unionByName(copies))
    assert lexicon == fp.build_lexicon(distinct)
    edited = spark.createDataFrame([(texts[0], " ".join(copied[:30] + other[:30]))], "text string, edited string")
    near = fp.likeness(*(fp.fingerprint(F.col(c), lexicon) for c in edited.columns))
    assert edited.select(near.alias("near")).first().near > 0.15


def test_likeness_follows_shared_terms(spark):
    words = [f"w{n}" for n in range(200)]
    texts = {"all": words, "again": words[::-1] + words[:5], "most": words[:180], "half": words[:100],
             "other": [f"z{n}" for n in range(200)], "long": words * 300, "none": [], "space": [" "], "one": ["w1"]}
    docs = spark.createDataFrame([(i, " ".join(t), k) for i, (k, t) in enumerate(texts.items())] + [(50, None, "null")], DOCS)
    lexicon = fp.build_lexicon(docs, low=0.0, high=1.0)
    made = docs.select("known", fp.fingerprint(F.col("text"), lexicon).alias("f"))
    got = {r.known: r.f for r in made.collect()}
    assert got["all"] == got["again"] == got["long"] and got["none"] == got["space"] == got["null"]
    first = made.where("known = 'all'").select(F.col("f").alias("g"))
    near = {r.known: r.n for r in made.join(F.broadcast(first)).select("known", fp.likeness(F.col("f"), F.col("g")).alias("n")).collect()}
    assert near["all"] == 1 and near["most"] > 0.6 > near["half"] > 0.2 and near["other"] == near["none"] == 0


def test_next_key_goes_round(spark):
    docs = spark.createDataFrame([(i,) for i in (5, 1, 9, 30)], "doc_id long")
    assert {r.doc_id: r.next_key for r in fp.with_next(docs, "doc_id").collect()} == {30: 9, 9: 5, 5: 1, 1: 30}
