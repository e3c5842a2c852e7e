"""Token files: an exact round trip against encoding each text alone."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from driftwood.llm import token_files


def test_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["one two", None, "", "long " * 30_000, "a  b", "é ü\n x"]
    rows = [(i * 7 % 101, texts[i % 6], i) for i in range(101)] + [(None, "no key", 0), (5, "same key", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(6)
    folder = token_files.new_folder(spark)
    manifest = token_files.write_token_files(docs, folder, path, parts=5)
    got = [tuple(r) for r in token_files.read_token_files(spark, folder, manifest).collect()]
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for key, text, _ in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(got, key=lambda r: r[1]) == want
    assert len({r[0] for r in manifest.select("part").collect()}) > 1


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = token_files.new_folder(spark)
    docs = spark.createDataFrame([], "doc_id long, text string")
    manifest = token_files.write_token_files(docs, folder, path)
    assert token_files.read_token_files(spark, folder, manifest).count() == 0
