"""Remove lines that repeat an earlier line, exactly or nearly, across a corpus.

Two lines match if the sets of their words have a Jaccard similarity of 0.8 or
more. All matches are found: every word belongs to one of a few blocks, and lines
that match differ in fewer words than there are blocks, so some blocks hold the
same words in both. A line is known by the blocks with the most letters, which few
other lines share. Pairs that have one in common are kept only if their lengths
and sketches still allow the similarity, and are then verified on the words
themselves. Lines with the same words form one class from the start, so copies
are never paired.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.llm.frames import by_bytes, free_name, text_or_empty
from driftwood.operators.joins import broadcast_if_small
from driftwood.session import materialize

SIMILARITY = 0.8
# More blocks than a line needs leave out those with few letters, but hold fewer words.
SPARE_BLOCKS = 0.25
MIXER = np.uint64(0x9E3779B97F4A7C15)
# Words of 64 bits in the sketches that are compared last.
LONG_SKETCH = 4
ENTRY = np.dtype([("tag", "<u4"), ("number", "<i8"), ("n", "<i4"), ("sketch", "<i8")])


def hashed(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word, zero for the empty one."""
    found = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    return np.where(np.asarray(pc.binary_length(words)) > 0, found, np.uint64(0))


def scrambled(values: np.ndarray) -> np.ndarray:
    """The hashes ``values`` with their bits mixed, so that their sums are hashes too."""
    mixed = (values ^ (values >> np.uint64(29))) * MIXER
    return mixed ^ (mixed >> np.uint64(32))


def line_words(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``line`` and ``word`` of each distinct word of each line, in order of lines,
    with the ``hashes`` and ``letters`` (bytes) of the words."""
    parts = pc.split_pattern(lines, " ")
    words = parts.flatten().dictionary_encode()
    hashes = hashed(words.dictionary)
    line = np.repeat(np.arange(len(lines)), np.diff(np.asarray(parts.offsets)))
    index = np.asarray(words.indices)
    real = hashes[index] != 0
    own = np.sort(line[real] << 32 | index[real])
    own = own[np.diff(own, prepend=-1) != 0]
    return own >> 32, own & 0xFFFFFFFF, hashes, np.asarray(pc.binary_length(words.dictionary)).astype(np.int64)


def described(lines: pa.Array) -> pa.RecordBatch:
    """``words_id`` (a hash of the line's set of words), ``n`` (its size) and
    ``sketch`` (64 bits, each the parity of the words that fall on it) of each line."""
    line, word, hashes, _ = line_words(lines)
    n = np.bincount(line, minlength=len(lines))
    ends = np.cumsum(n)
    total = np.concatenate([[np.uint64(0)], np.cumsum(scrambled(hashes)[word], dtype=np.uint64)])
    bit = np.uint64(1) << (hashes >> np.uint64(58))
    parity = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(bit[word])])
    return pa.RecordBatch.from_arrays(
        [pa.array((total[ends] - total[ends - n]).view(np.int64)), pa.array(n.astype(np.int32)),
         pa.array((parity[ends] ^ parity[ends - n]).view(np.int64))], ["words_id", "n", "sketch"])


def line_table(rows: DataFrame) -> DataFrame:
    """A row for each line of ``rows`` (``id``, ``text``) that has a word."""
    kind = rows.schema["id"].dataType.simpleString()

    def split(batches):
        for batch in by_bytes(batches, "text", 4 << 20):
            parts = pc.split_pattern(batch.column("text"), "\n")
            count = np.diff(np.asarray(parts.offsets))
            found = described(parts.flatten())
            number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            whole = pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(np.repeat(np.arange(len(count)), count))),
                 pa.array(number.astype(np.int32)), *found.columns], ["id", "line", *found.schema.names])
            yield whole.filter(pc.greater(whole.column("n"), 0))

    return rows.mapInArrow(split, f"id {kind}, line int, words_id long, n int, sketch long")


def most_apart(n: np.ndarray, similarity: float) -> np.ndarray:
    """In how many words a set of ``n`` words and one that matches it can differ."""
    largest = np.floor(n / similarity + 1e-6)
    return np.floor((n + largest) * ((1 - similarity) / (1 + similarity)) + 1e-6).astype(np.int64)


def block_keys(lines: pa.Array, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """``line`` and ``key`` of the blocks by which each line is known.

    Sets that match and differ in d words have all but d blocks in common. Each
    leaves out fewer blocks than that, those with the fewest letters, so the one
    with the most letters among the common blocks is a key of both. The number of
    blocks depends on the length, in steps of two; a line that may match lines of
    the next step has keys there too. Lines too short to match any but their
    copies have none.
    """
    line, word, hashes, letters = line_words(lines)
    n = np.bincount(line, minlength=len(lines))
    apart = most_apart(n, similarity)
    mixed = scrambled(hashes)
    owners, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for step in range(int(n.max(initial=0) / similarity + 1).bit_length()):
        chosen = (apart > 0) & (n < 2 << step) & (n / similarity + 1e-6 >= 1 << step)
        if not chosen.any():
            continue
        blocks = int(np.ceil((1 + SPARE_BLOCKS) * (most_apart(np.array((2 << step) - 1), similarity) + 1)))
        place = np.cumsum(chosen) - 1
        used = chosen[line]
        cell = place[line[used]] * blocks + (hashes % np.uint64(blocks)).astype(np.int64)[word[used]]
        size = int(chosen.sum()) * blocks
        total = np.tile(scrambled(np.arange(blocks, dtype=np.uint64) + np.uint64(step << 32)), size // blocks)
        np.add.at(total, cell, mixed[word[used]])
        weight = np.minimum(np.bincount(cell, letters[word[used]], size), 65535).astype(np.uint64)
        ranked = np.sort((weight << np.uint64(48) | scrambled(total) >> np.uint64(16)).reshape(-1, blocks), axis=1)
        kept = np.arange(blocks) >= blocks - 1 - apart[chosen][:, None]
        owners.append(np.repeat(np.flatnonzero(chosen), kept.sum(axis=1)))
        keys.append(scrambled(ranked[kept]))
    return np.concatenate(owners), np.concatenate(keys)


def wanted_lines(batch: pa.RecordBatch) -> tuple[pa.Array, dict[str, np.ndarray]]:
    """The lines of ``text`` that the structs in ``wanted`` name by their ``line``,
    and the fields of these structs."""
    parts, places = pc.split_pattern(batch.column("text"), "\n"), batch.column("wanted")
    starts = np.asarray(parts.offsets) - parts.offsets[0].as_py()
    entries = places.flatten()
    fields = {field.name: np.asarray(part) for field, part in zip(entries.type, entries.flatten())}
    at = np.repeat(starts[:-1], np.diff(np.asarray(places.offsets))) + fields["line"]
    return parts.flatten().take(pa.array(at)), fields


def key_entries(classes: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """A row for each key of a class that an earlier one has too: ``key``, ``number``,
    ``n``, ``sketch``, its ``place`` among the classes with the key (from 0), and
    ``head``, the first of them, if the two may match, with the bits by which their
    sketches are ``apart``. Classes that no later round can use are left out.

    Keys travel in packs, as most are found in one class only."""
    packs = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = classes.groupBy("first.id").agg(F.collect_list(F.struct("first.line", "number", "n", "sketch")).alias("wanted"))

    def pack(batches):
        for batch in by_bytes(batches, "text", 8 << 20):
            lines, fields = wanted_lines(batch)
            owner, key = block_keys(lines, similarity)
            target = ((key >> np.uint64(32)) % np.uint64(packs)).astype(np.int64)
            order = np.argsort(target, kind="stable")
            entries = np.empty(len(key), ENTRY)
            entries["tag"] = key[order] & np.uint64(0xFFFFFFFF)
            for name in ENTRY.names[1:]:
                entries[name] = fields[name][owner[order]]
            ends = np.cumsum(np.bincount(target, minlength=packs))
            # Byte by byte, as the high bytes are alike and shrink when compressed.
            found = [(i, entries[a:b].view("u1").reshape(-1, ENTRY.itemsize).T.tobytes())
                     for i, (a, b) in enumerate(zip(np.append(0, ends), ends)) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int32()),
                                              pa.array([e for _, e in found], pa.binary())], ["pack", "entries"])

    def repeated(table: pa.Table) -> pa.Table:
        e = np.concatenate([np.ascontiguousarray(np.frombuffer(part, "u1").reshape(ENTRY.itemsize, -1).T).view(ENTRY)[:, 0]
                            for part in table.column("entries").to_pylist()])
        order = np.argsort(e["tag"], kind="stable")
        same = np.diff(e["tag"][order].astype(np.int64)) == 0
        e = e[order[np.append(same, False) | np.append(False, same)]]
        e = e[np.lexsort((e["number"], e["tag"]))]
        tag, number = e["tag"].astype(np.int64), e["number"]
        # Rows that repeat a key and text leave the same entry twice.
        new = (np.diff(tag, prepend=-1) != 0) | (np.diff(number, prepend=-1) != 0)
        e, tag, number = e[new], tag[new], number[new]
        starts = np.flatnonzero(np.diff(tag, prepend=-1) != 0)
        size = np.diff(starts, append=len(e))
        head, size = np.repeat(starts, size), np.repeat(size, size)
        place, n, first = np.arange(len(e)) - head, e["n"], e["n"][head]
        apart = np.bitwise_count((e["sketch"] ^ e["sketch"][head]).view(np.uint64)).astype(np.int32)
        may = ((np.minimum(n, first) >= similarity * np.maximum(n, first) - 1e-9)
               & (apart <= (n + first) * ((1 - similarity) / (1 + similarity)) + 1e-6))
        return pa.table({"key": tag | table.column("pack")[0].as_py() << 32, "number": number, "n": n, "sketch": e["sketch"],
                         "place": place, "head": pa.array(number[head], mask=~may), "apart": apart}).filter(
            pa.array((place > 0) & (may | (size > 2))))

    texts = rows.join(wanted, "id").select("text", "wanted")
    return texts.mapInArrow(pack, "pack int, entries binary").groupBy("pack").applyInArrow(
        repeated, "key long, number long, n int, sketch long, place long, head long, apart int")


def line_classes(lines: DataFrame) -> DataFrame:
    """A row for each distinct set of words: ``words_id``, its ``first`` line, ``n``,
    ``sketch`` and ``number``, which ascends with the first line."""
    narrow = lines.groupBy("words_id").agg(F.min(F.struct("id", "line")).alias("first"), F.first("n").alias("n"),
                                           F.first("sketch").alias("sketch"))
    return narrow.orderBy("first").withColumn("number", F.monotonically_increasing_id())


def sketches_apart() -> Column:
    """In how many bits the sketches of two classes differ."""
    return F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b")))


def may_match(similarity: float) -> Column:
    """The length and sketch filters for two classes that share a key.

    A word that only one of two lines has changes one bit between their
    sketches, so they can't differ in more bits than the similarity allows words
    to differ.
    """
    n_a, n_b = F.col("n_a"), F.col("n_b")
    lengths = F.least(n_a, n_b) >= similarity * F.greatest(n_a, n_b) - 1e-9
    return lengths & (sketches_apart() <= (n_a + n_b) * ((1 - similarity) / (1 + similarity)) + 1e-6)


def nearest(pairs: DataFrame) -> DataFrame:
    """For each ``b`` the pair whose sketches differ least."""
    return pairs.groupBy("b").agg(F.min(F.struct("apart", "a")).alias("least")).select("least.a", "b")


def matches(pairs: DataFrame, classes: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """The classes ``number`` that match an earlier class, verified on the words."""
    pairs = materialize(pairs, "line-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("number")).distinct()
    places = classes.join(wanted, "number", "left_semi").select("number", "first.*")
    texts = materialize(word_sets(places, rows), "candidate-lines")
    # Long sketches rule out most pairs that don't match before any words are moved.
    close = pairs.select("a", "b")
    for side in "ab":
        close = close.join(texts.select(F.col("number").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), side)
    apart = sum(F.bit_count(F.get("bits_a", F.lit(i)).bitwiseXOR(F.get("bits_b", F.lit(i)))) for i in range(LONG_SKETCH))
    close = close.where(apart <= (F.col("n_a") + F.col("n_b")) * ((1 - similarity) / (1 + similarity)) + 1e-6).select("a", "b")
    both = (close.join(texts.select(F.col("number").alias("a"), F.col("words").alias("words_a")), "a")
            .join(texts.select(F.col("number").alias("b"), F.col("words").alias("words_b")), "b"))
    shared = F.size(F.array_intersect("words_a", "words_b"))
    union = F.size("words_a") + F.size("words_b") - shared
    return both.where(shared >= similarity * union - 1e-9).select(F.col("b").alias("number")).distinct()


def word_sets(places: DataFrame, rows: DataFrame) -> DataFrame:
    """``number``, the hashed distinct ``words``, their count ``n`` and a long sketch
    (``bits``) of the classes whose first lines ``places`` names; each text is split once."""
    wanted = places.groupBy("id").agg(F.collect_list(F.struct("line", "number")).alias("wanted"))

    def words(batches):
        for batch in by_bytes(batches, "text", 4 << 20):
            lines, fields = wanted_lines(batch)
            line, word, hashes, _ = line_words(lines)
            ends = np.append(0, np.cumsum(np.bincount(line, minlength=len(lines)))).astype(np.int32)
            own = hashes[word]
            bits = np.zeros((len(lines), LONG_SKETCH), np.uint64)
            np.bitwise_xor.at(bits, (line, (own >> np.uint64(32)) % np.uint64(LONG_SKETCH)), np.uint64(1) << (own >> np.uint64(58)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(fields["number"]), pa.array(np.diff(ends)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(lines) + 1, dtype=np.int32) * LONG_SKETCH), pa.array(bits.reshape(-1).view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(own.view(np.int64)))], ["number", "n", "bits", "words"])

    texts = rows.join(broadcast_if_small(wanted), "id").select("text", "wanted")
    return texts.mapInArrow(words, "number long, n int, bits array<long>, words array<long>").dropDuplicates(["number"])


def later_classes(classes: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """``number`` of all classes that match an earlier one.

    Each class is first compared with one of the earliest that share a key, which
    settles the members of a large group of near copies one by one. Only classes
    without a match so far are compared with other earlier ones: with the likeliest
    first, then with all the rest.
    """
    entries = materialize(key_entries(classes, rows, similarity), "line-keys")
    heads = entries.where("head is not null").select(F.col("head").alias("a"), F.col("number").alias("b"), "apart")
    settled = materialize(matches(nearest(heads), classes, rows, similarity), "later-lines")
    a, b = (side.select("key", *[F.col(c).alias(f"{c}_{name}") for c in ("number", "n", "sketch")]) for side, name in (
        (entries, "a"), (entries.where("place > 1").join(settled, "number", "left_anti"), "b")))
    others = a.join(b, "key").where((F.col("number_a") < F.col("number_b")) & may_match(similarity)).select(
        F.col("number_a").alias("a"), F.col("number_b").alias("b"), sketches_apart().alias("apart"))
    done = settled.withColumnRenamed("number", "b")
    pairs = materialize(others.unionByName(heads.join(done, "b", "left_anti")).distinct(), "open-pairs")
    likely = materialize(matches(nearest(pairs), classes, rows, similarity), "later-lines")
    rest = pairs.join(likely.withColumnRenamed("number", "b"), "b", "left_anti").select("a", "b")
    return settled.unionByName(likely).unionByName(matches(rest, classes, rows, similarity))


def identity(key: str, text: str) -> Column:
    """What tells rows apart: the key, then a hash of the text."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(text_or_empty(text)).alias("text_hash"))


def repeated_lines(rows: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``id`` and ``lines``, the numbers (from zero) of the lines to remove."""
    lines = materialize(line_table(rows), "lines")
    classes = materialize(line_classes(lines), "line-classes")
    later = later_classes(classes, rows, similarity).withColumn("later", F.lit(True))
    judged = classes.join(later, "number", "left").select("words_id", "first", "later")
    gone = lines.select("id", "line", "words_id").join(judged, "words_id").where(
        F.col("later").isNotNull() | (F.struct("id", "line") != F.col("first")))
    return gone.groupBy("id").agg(F.collect_set("line").alias("lines"))


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that match an earlier one, in order of keys,
    then line numbers.

    A line goes if any earlier line matches it, whether or not that one stays.
    Words are what stands between spaces. Lines without a word stay, as do null
    texts; a document whose lines all go keeps its row with an empty text. Rows
    with a null key are left as they are; rows that repeat a key and text count
    as one and stay alike, while different texts under one key are documents of
    their own, in order of a hash. An empty table gives an empty table.
    """
    rows = docs.where(F.col(key).isNotNull()).select(identity(key, text).alias("id"), text_or_empty(text).alias("text"))
    name, lines = free_name(docs, "line_key"), free_name(docs, "gone_lines")
    gone = materialize(repeated_lines(rows, similarity), "repeated-lines").select(
        F.col("id").alias(name), F.col("lines").alias(lines))
    kept = F.array_join(F.filter(F.transform(F.split(text, "\n"), lambda s, i: F.when(
        ~F.array_contains(lines, i), s)), lambda s: s.isNotNull()), "\n")
    return docs.join(broadcast_if_small(gone), identity(key, text) == F.col(name), "left").withColumn(
        text, F.when(F.col(lines).isNull(), F.col(text)).otherwise(kept)).drop(name, lines)
