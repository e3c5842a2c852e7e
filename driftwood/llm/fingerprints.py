"""I-Match document fingerprints over randomised lexicon subsets.

The lexicon holds the terms within a band of inverse document frequency: terms
in very many documents say little, and those in very few are often noise. Each
part of a fingerprint hashes the sorted distinct terms that a document has in
one random subset of the lexicon, so two documents that share many terms agree
in many parts. The subsets are nested: a subset's terms are those whose hash
begins like a random number, and a document is hashed in the smallest one that
holds any of its terms, so short and long documents both give telling parts.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.frames import text_or_empty
from driftwood.operators.joins import broadcast_if_small
from driftwood.operators.ranking import number_within
from driftwood.session import materialize

# Shares of all distinct texts that a lexicon term occurs in. The lower bound also
# bounds the lexicon: with d distinct terms to a document on average, at most
# d / LOW_SHARE terms can be that frequent, whatever the size of the corpus.
LOW_SHARE, HIGH_SHARE = 0.001, 0.05
SUBSETS = 32
SEED = 7
# The lexicon is a table of bits; terms are told apart by a hash, and one outside
# the band counts as listed if it shares its bit with one inside. Each byte holds
# seven bits, as Spark reads the number of a byte only from an ASCII character.
TABLE_BITS = 18
BYTE_SLOTS = 7
BLOCK_BITS = 10
PART_DIGITS = 8


def terms(text: Column) -> Column:
    """Hashes (63 bits) of the distinct lower-case words of a text."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.shiftrightunsigned(F.xxhash64(w), 1)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _slot(term: Column) -> tuple[Column, Column]:
    """The byte of the lexicon that a term falls on, and the value of its bit there."""
    place = F.shiftright(term, TABLE_BITS) % BYTE_SLOTS
    return (term.bitwiseAND(F.lit((1 << TABLE_BITS) - 1)).cast("int"),
            F.get(F.lit([1 << i for i in range(BYTE_SLOTS)]), place.cast("int")))


def _listed(table: Column, term: Column) -> Column:
    """Whether the lexicon ``table`` has the bit of a term."""
    at, bit = _slot(term)
    return F.ascii(F.substring(table, at + 1, F.lit(1)).cast("string")).bitwiseAND(bit) != 0


def build_lexicon(docs: DataFrame, text: str = "text", low: float = LOW_SHARE,
                  high: float = HIGH_SHARE) -> bytes:
    """The lexicon of a corpus: a bit for each slot that has a term in the band.

    Document frequencies are counted over all distinct texts, so that the terms
    of a text with many copies stay in the band; the table's size is fixed.
    """
    rows = docs.select(text_or_empty(text).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    copies = materialize(rows.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies")), "text-copies")
    total = copies.count()
    # Each of n copies counts as 1/n, which needs no shuffle of the texts.
    weighed = rows.join(broadcast_if_small(copies.where("copies > 1")), "text_hash", "left").select(
        F.explode(terms(F.col("text"))).alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("share"))
    counts = weighed.groupBy("term").agg(F.round(F.sum("share")).alias("count"))
    at, bit = _slot(F.col("term"))
    used = counts.where(F.col("count").between(low * total, high * total)).groupBy(at.alias("at")).agg(
        F.bit_or(bit).alias("bits"))
    every = docs.sparkSession.range(1 << TABLE_BITS).select(F.col("id").cast("int").alias("at"))
    digits = every.join(used, "at", "left").select(
        "at", F.lpad(F.hex(F.coalesce("bits", F.lit(0))), 2, "0").alias("digits"))

    def joined() -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "digits"))), lambda b: b["digits"]), "")

    blocks = digits.groupBy(F.shiftright("at", BLOCK_BITS).alias("block")).agg(joined().alias("digits"))
    return bytes(blocks.withColumnRenamed("block", "at").agg(F.unhex(joined())).first()[0])


def fingerprint(text: Column, lexicon: bytes, subsets: int = SUBSETS, seed: int = SEED) -> Column:
    """The fingerprint of a text: ``subsets`` parts of eight hexadecimal digits.

    A text without lexicon terms is hashed by all its terms; null counts as
    empty. Equal texts have equal fingerprints.
    """
    table = F.lit(bytearray(lexicon))
    draw = random.Random(seed)
    numbers = F.array(*[F.lit(draw.getrandbits(63)) for _ in range(subsets)])

    def part(own: Column, number: Column) -> Column:
        nearest = F.array_min(F.transform(own, lambda t: t.bitwiseXOR(number)))
        # The smallest subset with a term: hashes that agree with the number in
        # as many leading bits as the nearest, so that both differ from it alike.
        subset = _with(nearest, lambda near: F.filter(
            own, lambda t: t.bitwiseXOR(number).bitwiseXOR(near) <= near))
        return F.right(F.lpad(F.hex(F.xxhash64(F.array_sort(subset))), 16, "0"), F.lit(PART_DIGITS))

    def parts(every: Column) -> Column:
        known = F.filter(every, lambda t: _listed(table, t))
        return _with(F.when(F.size(known) > 0, known).otherwise(every), lambda own: F.array_join(
            F.transform(numbers, lambda n: part(own, n)), ""))

    return F.lower(_with(terms(F.coalesce(text, F.lit(""))), parts))


def likeness(a: Column, b: Column, subsets: int = SUBSETS) -> Column:
    """The share of parts in which two fingerprints agree, from 0 to 1."""
    def at(x: Column, i: Column) -> Column:
        return F.substring(x, i * PART_DIGITS + 1, F.lit(PART_DIGITS))

    same = F.filter(F.sequence(F.lit(0), F.lit(subsets - 1)), lambda i: at(a, i) == at(b, i))
    return F.size(same) / F.lit(float(subsets))


def with_next(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``next_key``, the next smaller key; after the smallest
    comes the largest."""
    numbered = number_within(rows.withColumn("every", F.lit(0)), "every", [F.col(key).desc()], "place")
    total = numbered.count()
    following = numbered.select(F.col(key).alias("next_key"),
                                F.pmod(F.col("place") - 1, F.lit(max(total, 1))).alias("place"))
    return numbered.join(following, "place").drop("place", "every")
