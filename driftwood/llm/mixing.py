"""Mix sources to target weights by replicating each document a Poisson number
of times.

Every step is a DataFrame expression: the count of a document is read off its
source's Poisson distribution at a point that a hash of the document and the
seed gives, so a rerun, a retried task or another partitioning gives the same
mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.llm.frames import free_name
from driftwood.operators.joins import broadcast_if_small

# Exponent of the default targets: between 1 (sources keep their shares) and
# 0 (every source gets the same share).
TEMPERATURE = 0.7
SEED = 42


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) from a hash of ``parts``, in steps of 2**-53."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def poisson_steps(mean: Column) -> Column:
    """The cumulative Poisson probabilities of ``mean`` for 0, 1, 2, ... copies,
    as far as they differ from one in steps of 2**-53.

    The terms are summed as logarithms, so a large mean does not underflow.
    """
    last = F.ceil(mean + 12 * F.sqrt(mean) + 24).cast("int")
    steps = F.aggregate(
        F.sequence(F.lit(1), last),
        F.struct((-mean).alias("log"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("all")),
        lambda acc, k: F.struct(
            (acc["log"] + F.log(mean) - F.log(k.cast("double"))).alias("log"),
            (acc["sum"] + F.exp(acc["log"] + F.log(mean) - F.log(k.cast("double")))).alias("sum"),
            F.concat(acc["all"], F.array(
                acc["sum"] + F.exp(acc["log"] + F.log(mean) - F.log(k.cast("double"))))).alias("all")),
        lambda acc: acc["all"])
    return F.when(mean > 0, steps).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, targets: dict[str | None, float] | None = None,
                     source: str = "source", text: str = "text",
                     temperature: float = TEMPERATURE) -> DataFrame:
    """Mean copies per document of each source: ``source``, ``rate``, ``steps``.

    A source's rate is its target share of all characters over its present
    share, so the mix has as many characters as the input. ``targets`` names
    weights by source (others get none); without it a source's target is its
    present share to the power ``temperature``. Null is a source like any other.
    """
    size = F.sum(F.coalesce(F.length(text), F.lit(0)) + 1).cast("double")
    found = docs.groupBy(F.col(source).cast("string").alias("source")).agg(size.alias("size"))
    if targets is None:
        weighed = found.withColumn("weight", F.pow("size", F.lit(float(temperature))))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in targets.items()], "name string, weight double")
        weighed = (found.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("name")), "left")
                   .select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    every = Window.partitionBy(F.lit(0))  # one row per source
    share = F.try_divide(F.col("weight"), F.sum("weight").over(every))
    rates = weighed.select("source", F.coalesce(
        share * F.sum("size").over(every) / F.col("size"), F.lit(0.0)).alias("rate"))
    return rates.withColumn("steps", poisson_steps(F.col("rate")))


def mix(docs: DataFrame, targets: dict[str | None, float] | None = None, key: str = "doc_id",
        source: str = "source", text: str = "text", seed: int = SEED,
        copy: str | None = None) -> DataFrame:
    """``docs`` with every row repeated by its source's Poisson count, in a
    random order over all partitions.

    All columns stay as they are; ``copy`` adds a column that numbers the
    copies of a row from zero. Rows that share key and text get the same
    count. Null keys, texts and sources are values like any other; an empty
    table gives an empty mix.
    """
    name, rate, number = (free_name(docs, n) for n in ("mix_source", "mix_steps", "mix_copy"))
    rates = broadcast_if_small(repetition_rates(docs, targets, source, text)
                               .select(F.col("source").alias(name), F.col("steps").alias(rate)))
    point = uniform(F.lit(seed), F.col(key), F.col(text))
    drawn = docs.join(rates, F.col(source).cast("string").eqNullSafe(F.col(name))).withColumn(
        rate, F.size(F.filter(rate, lambda step: step <= point)))
    place = free_name(docs, "mix_place")
    copies = (drawn.where(F.col(rate) > 0)
              .withColumn(number, F.explode(F.sequence(F.lit(0), F.col(rate) - 1)))
              .withColumn(place, F.xxhash64(F.lit(seed + 1), F.col(key), F.col(text), F.col(number)))
              .repartition(place).sortWithinPartitions(place))
    return copies.select(*[F.col(f"`{c}`") for c in docs.columns],
                         *([F.col(number).alias(copy)] if copy else []))
