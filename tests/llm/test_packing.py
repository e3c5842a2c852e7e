"""Packing: every id in exactly one place, capacities kept, few sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from driftwood.llm import packing

DOCS = "doc_id long, text string, piece int, block string"


@pytest.fixture()
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_best_fit_keeps_capacities_and_is_tight():
    lengths = np.random.default_rng(1).integers(1, 2049, 3000)
    for capacity in ((2048, 2048, 2048**2), (2048, 2, 2048**2), (2048, 9, 2_500_000)):
        sequence, offset = packing.best_fit(lengths, capacity)
        used = defaultdict(list)
        for i, s in enumerate(sequence):
            used[s].append((offset[i], lengths[i]))
        for parts in used.values():
            sizes = [n for _, n in sorted(parts)]
            assert [o for o, _ in sorted(parts)] == [sum(sizes[:i]) for i in range(len(sizes))]
            assert sum(sizes) <= capacity[0] and len(sizes) <= capacity[1]
            assert sum(int(n) ** 2 for n in sizes) <= capacity[2] or len(sizes) == 1
        if capacity[1] == 2048:
            assert len(used) <= 1.03 * np.ceil(lengths.sum() / 2048)


def test_pieces_hold_all_ids(spark, tokenizer):
    rows = [(i, "word " * (i * 37 % 900), 0, "") for i in range(150)]
    rows += [(1000, None, 0, ""), (1001, "", 0, ""), (None, "a", 0, ""), (7, "ab " * 50_000, 0, ""), (3, "z", 0, None)]
    docs = spark.createDataFrame(rows, DOCS)
    out = packing.pack(docs, tokenizer, block_pieces=60).toPandas()
    encode = Tokenizer.from_file(tokenizer)
    want = []
    for key, text, *_ in rows:
        ids = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(key or -1, k, a, len(ids[a:a + 2048]), zlib.crc32(ids[a:a + 2048].tobytes()))
                 for k, a in enumerate(range(0, len(ids), 2048))]
    keys = out["doc_id"].fillna(-1).astype(int).replace(0, -1)
    got = zip(keys, out["piece"], out["start"], out["length"], out["ids_crc32"], strict=True)
    assert sorted(map(tuple, got)) == sorted(want)
    for _, group in out.sort_values("offset").groupby("sequence_id"):
        assert (group["offset"] == group["length"].cumsum() - group["length"]).all()
        assert group["length"].sum() <= 2048
    assert packing.pack(docs.limit(0), tokenizer).count() == 0
