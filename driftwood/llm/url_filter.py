"""URL filtering: fixed rules first, gradient-boosted trees for the rest.

The trees see lexical features of an address: lengths, depth, the share of
digits, character entropy, numbers of parameters and marks, the first words of host and path, and
how often addresses under its domain suffix occur and are blocked among the
labelled ones. They are trained on labelled addresses, where blocked and allowed
ones weigh the same. For half of these the suffix counts as unknown, so that the
trees can also judge addresses under suffixes that no label has.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.frames import free_name
from driftwood.operators.joins import broadcast_if_small
from driftwood.session import materialize

ALLOW, BLOCK = "allow", "block"
# The trees are fitted on about so many labelled addresses, drawn by a hash.
TRAIN_URLS = 20_000
TREES, DEPTH = 10, 4
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_share",
            "entropy", "parameters", "marks", "suffix_share", "suffix_blocked"]
# The first words of host and path fall into so many slots each.
WORD_SLOTS = 16
UNKNOWN_SUFFIX = {"suffix_share": 0.0, "suffix_blocked": 0.5}


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty without ``://`` or for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (a host, then the start of a path) that fits the host
    or a parent domain of it and the start of the path; else null."""
    tests = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        domain, slash, start = rule.partition("/")
        of = (host == domain) | host.endswith(f".{domain}")
        tests.append(F.when(of & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*tests, F.lit(None).cast("string"))


def entropy(text: Column) -> Column:
    """Bits per character of a text's own character distribution."""
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: (
        F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0), lambda a, p: a - p * F.log2(p))


def one_of(word: Column) -> Column:
    """``WORD_SLOTS`` zeros, but for a one in the word's slot."""
    slot = F.pmod(F.xxhash64(word), F.lit(WORD_SLOTS))
    return F.transform(F.array_repeat(slot, WORD_SLOTS), lambda own, i: (own == i).cast("double"))


def lexical(rows: DataFrame) -> DataFrame:
    """Rows of ``url``, ``host`` and ``path`` with the lexical features and ``suffix``."""
    url = F.coalesce("url", F.lit(""))

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    return rows.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"), "host_depth": count(F.col("host"), r"\."),
        "path_depth": count(F.col("path"), "/"),
        "digit_share": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "entropy": entropy(url), "parameters": count(url, "[?&][^?&=#]+="),
        "marks": count(url, "[-_%~@]"), "words": F.concat(
            one_of(F.substring_index("host", ".", 1)), one_of(F.regexp_extract("path", "^/([^/]*)", 1))),
        "suffix": F.substring_index("host", ".", -1)})


def judge(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url",
          train_urls: int = TRAIN_URLS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` in place of any such columns.

    Addresses that a rule decides are the labelled ones. If those hold one
    verdict only, or there are none, no trees can be trained and the others are
    allowed. Null and empty addresses, and others without a host, have an empty
    host and path and are allowed: there is nothing to judge.
    """
    new = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c.lower() not in new or c == url]
    packed, label = free_name(pages, "kept"), "label"
    verdicts = dict(rules)
    rows = pages.select(F.struct(*[f"`{c}`" for c in kept]).alias(packed), F.col(url).alias("url"),
                        host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    blocked = rule.isin(*[r for r, v in verdicts.items() if v == BLOCK])
    rows = lexical(rows.withColumn("rule", rule)).withColumn(label, blocked.cast("double"))
    stats = rows.where("label is not null").groupBy("suffix").agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("bad"))
    total = stats.agg(F.sum("n"), F.sum("bad")).first()
    n, bad = total[0] or 0, total[1] or 0.0
    shared = broadcast_if_small(stats.select(
        "suffix", (F.col("n") / F.lit(max(n, 1))).alias("suffix_share"),
        # Blocked labels weigh as much as the allowed ones together; ten labels without
        # a lean stand against chance in rare suffixes.
        ((F.col("bad") / max(bad, 1) * n / 2 + 5) / (
            F.col("bad") / max(bad, 1) * n / 2 + (F.col("n") - F.col("bad")) / max(n - bad, 1) * n / 2 + 10)
         ).alias("suffix_blocked")))
    rows = rows.join(shared, "suffix", "left").fillna(UNKNOWN_SUFFIX)
    if 0 < bad < n:
        rows = rows.withColumn("word_vector", array_to_vector("words"))
        assembler = VectorAssembler(inputCols=[*FEATURES, "word_vector"], outputCol="features")
        share = F.shiftrightunsigned(F.xxhash64("url"), 11) / F.lit(float(1 << 53))
        hidden = F.pmod(F.xxhash64("url"), F.lit(2)) == 0
        labelled = materialize(rows.where(F.col(label).isNotNull() & (share * n <= train_urls)).select(
            "url", label, "words", *FEATURES), "labelled-urls")
        weight = F.when(F.col(label) > 0, n / (2 * bad)).otherwise(n / (2 * (n - bad)))
        train = assembler.transform(labelled.withColumns(
            {c: F.when(hidden, v).otherwise(F.col(c)) for c, v in UNKNOWN_SUFFIX.items()}).withColumns(
            {"weight": weight, "word_vector": array_to_vector("words")})).select("features", label, "weight")
        trees = GBTClassifier(labelCol=label, weightCol="weight", maxIter=TREES, maxDepth=DEPTH, seed=1)
        rows = trees.fit(train).transform(assembler.transform(rows))
    else:
        rows = rows.withColumn("prediction", F.lit(0.0))
    guess = F.when((F.col("prediction") > 0) & (F.col("host") != ""), BLOCK).otherwise(ALLOW)
    known = F.when(F.col(label) > 0, BLOCK).when(F.col(label) == 0, ALLOW)
    return rows.select(F.col(f"{packed}.*"), "host", "path", "rule",
                       F.coalesce(known, guess).alias("verdict"))
