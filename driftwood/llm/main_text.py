"""The main text of web pages, without menus, adverts, comments and the like.

A page is a sequence of text blocks. Each block is described by the elements that
hold it, their class names, its words, its length and its share of link text. A
bidirectional LSTM reads the whole sequence and tells the blocks of the article
from the rest. It is trained on made-up pages whose main text is known.
"""

from __future__ import annotations

from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import recurrent
from driftwood.llm.frames import by_bytes, free_name
from driftwood.llm.page_blocks import Block, read_blocks
from driftwood.llm.page_layouts import PageMaker

# Names of elements and classes, and words, fall into slots by a hash.
PATH_SLOTS = 512
WORD_SLOTS = 128
INPUTS = PATH_SLOTS + WORD_SLOTS + 3
TRAINING_PAGES = 2000
HIDDEN = 16
ROUNDS = 6
SEED = 11
WORDS_KEPT = 200_000


@lru_cache(maxsize=50_000)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """A one for each name on a path; the innermost element counts by itself too."""
    out = np.zeros(PATH_SLOTS, np.float32)
    for name in [*path, *(f"in {name}" for name in path[-1:])]:
        out[crc32(name.encode()) % PATH_SLOTS] = 1
    return out


class WordSlots(dict):
    """The slot of each word, worked out once."""

    def __missing__(self, word: str) -> int:
        if len(self) > WORDS_KEPT:
            self.clear()
        self[word] = slot = crc32(word.encode("utf-8", "surrogatepass")) % WORD_SLOTS
        return slot


SLOTS = WordSlots()


def describe(blocks: list[Block]) -> tuple[np.ndarray, np.ndarray]:
    """The path vectors of the blocks, and what describes their text: the slots
    of all words at length one, the share of links, and the length twice."""
    words = [block.text.lower().split() for block in blocks]
    counts = np.array([len(w) for w in words])
    slots = np.fromiter((SLOTS[w] for listed in words for w in listed), np.int64, counts.sum())
    at = np.repeat(np.arange(len(blocks)), counts) * WORD_SLOTS + slots
    seen = np.bincount(at, minlength=len(blocks) * WORD_SLOTS).reshape(len(blocks), WORD_SLOTS)
    seen = seen / np.sqrt(np.maximum((seen ** 2).sum(axis=1, keepdims=True), 1))
    size = np.log1p(counts) / 5
    rest = np.column_stack([seen, [b.linked for b in blocks], size, size > 0.5])
    return np.stack([path_vector(b.path) for b in blocks]), rest.astype(np.float32)


def fit(pages: int = TRAINING_PAGES, hidden: int = HIDDEN, rounds: int = ROUNDS, seed: int = SEED) -> recurrent.Weights:
    """Weights fitted on ``pages`` made-up pages."""
    maker = PageMaker(seed)
    drawn = [maker.page() for _ in range(pages)]
    inputs = [np.concatenate(describe(blocks), axis=1) for blocks, _ in drawn]
    return recurrent.fit(inputs, [np.array(labels, np.float32) for _, labels in drawn], hidden, rounds, seed=seed)


def fit_in_task(spark: SparkSession) -> recurrent.Weights:
    """``fit`` in a task of its own, which takes one core."""
    def run(batches):
        for _ in batches:
            weights = fit()
            yield pa.RecordBatch.from_pydict({
                "name": list(weights), "shape": [list(w.shape) for w in weights.values()],
                "numbers": [w.tobytes() for w in weights.values()]})

    rows = spark.range(1, numPartitions=1).mapInArrow(run, "name string, shape array<long>, numbers binary").collect()
    return {r["name"]: np.frombuffer(r["numbers"], np.float32).reshape(r["shape"]) for r in rows}


def main_blocks(pages: list[list[Block]], weights: recurrent.Weights) -> list[list[Block]]:
    """The blocks of each page that are main text."""
    blocks = [b for page in pages for b in page]
    if not blocks:
        return pages
    lengths = np.array([len(page) for page in pages])
    paths, rest = describe(blocks)
    driven = {way: paths @ weights[f"{way}_in"][:PATH_SLOTS] + rest @ weights[f"{way}_in"][PATH_SLOTS:]
              for way in ("forward", "backward")}
    chosen = iter((recurrent.chance(weights, driven, lengths) > 0.5).tolist())
    return [[b for b in page if next(chosen)] for page in pages]


def extract_main_text(pages: DataFrame, html: str = "html", out: str = "text",
                      weights: recurrent.Weights | None = None) -> DataFrame:
    """``pages`` with the main text of ``html`` as column ``out``, in place of any
    column of that name.

    Blocks stand in page order with an empty line between them. Character
    references are decoded, and white space within a block is one space. A null or
    empty page, and one without main text, give an empty text. Every row keeps its
    own result, repeated rows included.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights or fit_in_task(pages.sparkSession))
    name = free_name(pages, "main_text")

    def judge(column: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([pc.fill_null(column, "")], ["html"])
        texts = []
        for part in by_bytes([rows], "html"):
            read = [read_blocks(page) for page in part.column("html").to_pylist()]
            texts += ["\n\n".join(b.text for b in kept) for kept in main_blocks(read, shared.value)]
        return pa.array(texts, pa.string())

    found = pages.withColumn(name, F.arrow_udf(judge, "string")(F.col(html).cast("string")))
    keep = [f"`{c}`" for c in pages.columns if c.lower() != out.lower()]
    return found.select(*keep, F.col(name).alias(out))
