"""Word-wise encoding against encoding whole texts."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftwood.llm.tokens import WordEncoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def check(encoder, tokenizer, texts):
    ids, starts = encoder.encode(pa.array(texts, pa.string()))
    got = [ids[a:b].tolist() for a, b in zip(starts, starts[1:])]
    assert got == [plain(tokenizer, t) for t in texts]


@pytest.mark.parametrize("name", FILES)
def test_equals_whole_texts(name, small_dir):
    tokenizer = Tokenizer.from_file(path(name))
    encoder = WordEncoder(path(name), memory_words=5000)
    check(encoder, tokenizer, [None, "", " ", "a", " a", "a ", "  a", "a   b", "x<|endoftext|> y", "<|endoftext|>", "\n a", "a !!!!!!!! b",
                              "İx Ǆ İ don't' no.\nYes (a) x" + "!" * 50, "w" * 50_000])
    check(encoder, tokenizer, [])
    texts = [r[0] for r in duckdb.sql(f"select text from '{small_dir}/documents.parquet'").fetchall()]
    check(encoder, tokenizer, texts)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(alphabet=" \n\t a'sB1.é́ß", max_size=12), max_size=4))
    def on_odd_spaces(texts):
        check(encoder, tokenizer, texts)

    on_odd_spaces()
    assert isinstance(encoder.encode(pa.array(["a"]))[0], np.ndarray)
