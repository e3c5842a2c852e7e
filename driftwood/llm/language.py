"""Language identification with string kernels.

Two texts are as alike as the character n-grams (of one to four characters)
that both contain, by presence, normalised by their numbers of n-grams. A
text's kernels with a set of landmark texts (the Nyström approximation) are the
inputs of one ridge regression per language against all others. Since a kernel
with a landmark is a product of two presence vectors, landmarks and regression
weights multiply into one matrix, and a batch of texts is scored by one matrix
product.

N-grams are told apart by a hash, so the vectors have a fixed length in any
script.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.llm.frames import by_bytes, free_name
from driftwood.operators.joins import broadcast_if_small

UNKNOWN = "und"
MAX_N = 4
BUCKET_BITS = 15
# The model is fitted on at most so many texts of each language, drawn by a
# hash of the text; predictions read every text whole.
TEXTS_PER_LANGUAGE = 400
LANDMARKS = 400
RIDGE = 1e-2
BATCH_TEXTS = 128


@dataclass(frozen=True)
class Model:
    """``weights`` has a row for each n-gram bucket and a column per language."""

    languages: list[str]
    weights: np.ndarray


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """The lower-case form of each UTF-16 unit that is a letter or part of a
    pair; a space for the others."""
    def unit(i: int) -> int:
        c = chr(i)
        if 0xD800 <= i < 0xE000:
            return i
        return ord(c.lower()[0]) if c.isalpha() else 32
    return np.array([unit(i) for i in range(1 << 16)], np.uint32)


def presence(texts: list[str | None]) -> np.ndarray:
    """A row per text with a one for each n-gram bucket that the text has."""
    out = np.zeros((len(texts), 1 << BUCKET_BITS), np.float32)
    for row, text in zip(out, texts, strict=True):
        units = letters()[np.frombuffer((text or "").encode("utf-16-le", "surrogatepass"), "<u2")]
        gram = np.zeros(len(units) + 1, np.uint32)
        for n in range(min(MAX_N, len(units))):
            gram = gram[:-1] * np.uint32(0x01000193) + units[n:] + np.uint32(1)
            mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            row[mixed >> np.uint32(32 - BUCKET_BITS)] = 1
    return out


def normalised(rows: np.ndarray) -> np.ndarray:
    """Presence vectors at length one, so that a product of two is their kernel."""
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def unpacked(bits: np.ndarray) -> np.ndarray:
    """Normalised vectors from packed presence bits, a row each."""
    return normalised(np.unpackbits(bits, axis=1).astype(np.float32))


def solve(rows: np.ndarray, labels: list[str], landmarks: int = LANDMARKS,
          ridge: float = RIDGE) -> Model:
    """Ridge regression in the span of evenly drawn landmarks, a language against
    the rest. ``rows`` holds packed presence bits, unpacked a few at a time."""
    names = sorted(set(labels))
    marks = unpacked(rows[np.unique(np.linspace(0, len(rows) - 1, landmarks).astype(int))])
    inner = (marks @ marks.T).astype(float)
    outer = np.concatenate([unpacked(rows[i:i + BATCH_TEXTS]) @ marks.T
                            for i in range(0, len(rows), BATCH_TEXTS)]).astype(float)
    goal = np.where(np.array(labels)[:, None] == names, 1.0, -1.0)
    share = (goal > 0).mean(axis=0)  # each language weighs as much as the rest together
    weight = np.where(goal > 0, 0.5 / share, 0.5 / np.maximum(1 - share, 1e-9))
    factors = [np.linalg.lstsq((outer * w[:, None]).T @ outer + ridge * len(rows) * (inner + 1e-6 * np.eye(len(marks))),
                               outer.T @ (w * g), rcond=None)[0] for w, g in zip(weight.T, goal.T)]
    return Model(names, (marks.T @ np.stack(factors, axis=1)).astype(np.float32))


def sample(docs: DataFrame, text: str, lang: str, per_language: int) -> DataFrame:
    """``lang`` and ``bits`` (packed presence vector) of at most ``per_language``
    different texts of each language."""
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"),
                       F.xxhash64(text).alias("draw")).where("text is not null and lang is not null")
    counts = broadcast_if_small(rows.groupBy("lang").agg(F.count_distinct("draw").alias("n")))
    share = (F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53)))
    drawn = rows.join(counts, "lang").where(share * F.col("n") <= 1.5 * per_language + 10)

    def packed(batches):
        for batch in by_bytes(batches, "text"):
            for part in (batch.slice(i, BATCH_TEXTS) for i in range(0, batch.num_rows, BATCH_TEXTS)):
                bits = np.packbits(presence(part.column("text").to_pylist()).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), part.column("draw"), pa.array([b.tobytes() for b in bits])],
                    ["lang", "draw", "bits"])

    vectors = (drawn.select("text", "lang", "draw").mapInArrow(packed, "lang string, draw long, bits binary")
               .dropDuplicates(["lang", "draw"]))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return vectors.withColumn("place", place).where(F.col("place") <= per_language)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang",
        per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Fit on the rows with text and language. Without any, the model knows no
    language and every text is ``und``."""
    rows = sorted(sample(docs, text, lang, per_language).collect(), key=lambda r: (r.draw, r.lang))
    if not rows:
        return Model([], np.zeros((1 << BUCKET_BITS, 0), np.float32))
    bits = np.stack([np.frombuffer(r.bits, np.uint8) for r in rows])
    return solve(bits, [r.lang for r in rows])


def predict(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) in place of any such columns.

    ``und`` with score zero stands for a null text and one without a letter.
    """
    out = free_name(docs, "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series, letter: pd.Series) -> pd.DataFrame:
        known, best = np.array([*shared.value.languages, UNKNOWN], object), []
        for i in range(0, len(texts), BATCH_TEXTS):
            found = normalised(presence(texts[i:i + BATCH_TEXTS].tolist())) @ shared.value.weights
            best.append(np.column_stack([found.argmax(axis=1), found.max(axis=1)]))
        best = np.concatenate(best or [np.zeros((0, 2))])
        yes = letter.to_numpy(bool)
        return pd.DataFrame({
            "lang_pred": known[np.where(yes, best[:, 0], -1).astype(int)],
            "score": np.where(yes, np.clip((1 + best[:, 1]) / 2, 0, 1), 0.0)})

    if not model.languages:
        answer = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        judge = F.pandas_udf(score, "lang_pred string, score double")
        answer = judge(F.col(text), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    judged = docs.withColumn(out, answer)
    keep = [f"`{c}`" for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return judged.select(*keep, F.col(out)["lang_pred"].alias("lang_pred"), F.col(out)["score"].alias("score"))
