"""Ready-made corpus queries over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import (
    exact_dedup,
    fingerprints,
    language,
    line_dedup,
    main_text,
    mixing,
    packing,
    simhash,
    token_files,
    url_filter,
)
from driftwood.llm import personal_data as pii
from driftwood.llm.frames import text_or_empty
from driftwood.operators.joins import broadcast_if_small
from driftwood.session import materialize


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in each document: counts by kind, a digest of the
    spans of the four base kinds, and all spans."""
    found = pii.find_spans(table(spark, root, "documents"))
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select("doc_id", *map(count, pii.BASE_KINDS),
                        F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(spans).alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents, repeated or left out so that the sources reach their
    target shares, in random order; ``copy`` numbers a document's copies."""
    return mixing.mix(table(spark, root, "documents"), copy="copy")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents: the lower half of the id range is
    the snapshot, the upper half the batch that comes in."""
    docs = table(spark, root, "documents")
    first, last = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = ((first or 0) + (last or 0)) // 2
    return exact_dedup.dedup(docs.where(F.coalesce("doc_id", F.lit(middle)) <= middle),
                             docs.where(F.col("doc_id") > middle))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packing.pack(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document's ids in token files that
    hold the whole corpus, read back from the files."""
    folder = token_files.new_folder(spark)
    manifest = token_files.write_token_files(
        table(spark, root, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, folder, manifest)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document. A quarter of the documents, drawn
    by a checksum of their ids, is held out of the training."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    return language.predict(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


# What is known of some hosts and paths: the most specific rule that fits counts.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document, and how alike it is to the fingerprints of
    an edited text and of the next document.

    The edited text has the second half of the document replaced by as many
    characters of the next document, in descending order of ids.
    """
    docs = table(spark, root, "documents").select("doc_id", text_or_empty().alias("text"))
    lexicon = fingerprints.build_lexicon(docs)
    own = materialize(docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), fingerprints.fingerprint(
        F.col("text"), lexicon).alias("fingerprint")), "fingerprints")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    order = materialize(fingerprints.with_next(own.select("doc_id", "n_chars"), "doc_id"), "next-documents")
    # Only the two halves that make up an edited text are shuffled.
    sizes = order.select("doc_id", "next_key", half.alias("half"))
    starts = docs.join(broadcast_if_small(sizes.select("doc_id", "half", "next_key")), "doc_id").select(
        "doc_id", "next_key", F.expr("left(text, length(text) - half)").alias("start"))
    ends = (docs.withColumnRenamed("doc_id", "next_key")
            .join(broadcast_if_small(sizes), "next_key").select("doc_id", F.expr("left(text, half)").alias("end")))
    edited = starts.join(ends, "doc_id").select("doc_id", "next_key", F.concat("start", "end").alias("edited"))
    made = edited.select("doc_id", "next_key", F.sha2("edited", 256).alias("edited_sha256"),
                         fingerprints.fingerprint(F.col("edited"), lexicon).alias("edited_fingerprint"))
    after = own.select(F.col("doc_id").alias("next_key"), F.col("fingerprint").alias("next_fingerprint"))
    return materialize(made, "edited").join(own, "doc_id").join(after, "next_key").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed: by the most specific rule that
    fits it, else by trees trained on the addresses that rules decide."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return line_dedup.dedup_lines(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page, and its length in characters."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
