"""Token ids of many texts, with each distinct word encoded once per process.

The byte-level and word-level BPE files this library reads never join
characters across the start of a space-led word, so the ids of a text are the
ids of its words in a row. Words repeat; encoding each once is many times
faster than encoding every text. New words are encoded many at a time, as one
text, and told apart by the tokens that start or end a word.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import repeat
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words remembered by a process, about 150 bytes each; beyond it the memory
# starts afresh.
MEMORY_WORDS = 500_000
# Words encoded as one text, and words encoded one by one in a call.
JOINED, BATCH = 500, 2000
# Closing marks, up to so many, are encoded apart from a word.
CLOSING = 6
END_ID = 0


class WordEncoder:
    """Encodes columns of texts with the tokenizer in the file at ``path``.

    The ids are those of ``Tokenizer.encode`` with ``add_special_tokens=False``:
    the string of a special token that occurs in a text is that token.
    """

    def __init__(self, path: str, memory_words: int = MEMORY_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.memory_words = memory_words
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Texts with two spaces in a row, which are one token or two by what follows, or
        # with a special token are encoded whole.
        self.whole = "|".join(["  ", *special])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_marked = any(t.endswith("</w>") for t in vocabulary)
        self.marks = np.zeros(max(vocabulary.values()) + 1, bool)
        self.marks[[i for t, i in vocabulary.items() if (t.endswith("</w>") if self.ends_marked else t[0] == "Ġ")]] = True
        self.forget()

    def forget(self) -> None:
        """Start with the empty piece, number 0, only."""
        self.known = {"": 0}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def single(self, pieces: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for i in range(0, len(pieces), BATCH)
                for e in self.tokenizer.encode_batch_fast(pieces[i:i + BATCH], add_special_tokens=False)]

    def joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of space-led words of letters, and how many each word has."""
        found = self.single(["".join(words)])[0]
        marked = np.flatnonzero(self.marks[found])
        if len(marked) == len(words):
            edges = [-1, *marked] if self.ends_marked else [*marked, len(found)]
            return found, np.diff(edges)
        apart = self.single(words)  # a letter that lower case turns into two characters
        return np.concatenate(apart), np.array([len(ids) for ids in apart])

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember them."""
        words = [p for p in pieces if p[0] == " " and p[1:].isalpha()]
        others = [p for p in pieces if p[0] != " " or not p[1:].isalpha()]
        found = [self.joined(words[i:i + JOINED]) for i in range(0, len(words), JOINED)]
        apart = self.single(others)
        sizes = np.concatenate([*(n for _, n in found), [len(ids) for ids in apart]]).astype(np.int64)
        self.known.update(zip(words + others, range(len(self.ends), len(self.ends) + len(pieces))))
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found), *apart])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def numbers(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece, new ones included."""
        coded = pieces.dictionary_encode()
        listed = coded.dictionary.to_pylist()
        found = np.fromiter(map(self.known.get, listed, repeat(-1)), np.int64, len(listed))
        new = np.flatnonzero(found < 0).tolist()
        if new:
            self.learn([listed[i] for i in new])
            found[new] = [self.known[listed[i]] for i in new]
        return found[np.asarray(coded.indices)]

    def words(self, words: pa.Array) -> pa.ListArray:
        """Ids of each word. Closing marks are encoded apart from a word that ends
        in a letter, as the tokenizers do, so a word counts once however it is
        punctuated."""
        core = pc.utf8_rtrim(words, characters=punctuation)
        closing = np.asarray(pc.binary_length(words)) - np.asarray(pc.binary_length(core))
        closing[(closing > CLOSING) | ~np.asarray(pc.match_substring_regex(core, r"\p{L}$"))] = 0
        first = self.numbers(pc.if_else(pa.array(closing > 0), core, words))
        second = np.zeros(len(words), np.int64)
        for size in np.unique(closing[closing > 0]).tolist():
            at = closing == size
            second[at] = self.numbers(pc.utf8_slice_codeunits(words.filter(pa.array(at)), -size))
        pieces = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], self.ends]), pa.int32()), pa.array(self.ids))
        both = pieces.take(pa.array(np.column_stack([first, second]).reshape(-1)))
        return pa.ListArray.from_arrays(pa.array(np.asarray(both.offsets)[::2]), both.values)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each followed by the end id, and the start of
        each text's ids (one start more than texts). A null text has only the
        end id."""
        if len(self.known) > self.memory_words:
            self.forget()
        texts = pc.fill_null(texts.cast(pa.string()), "")
        n = len(texts)
        odd = np.asarray(pc.match_substring_regex(texts, self.whole))
        parts = pc.split_pattern(pc.if_else(pa.array(odd), "", texts), " ")
        starts = np.asarray(parts.offsets) - parts.offsets[0].as_py()
        coded = parts.flatten().dictionary_encode()
        first = coded.take(pa.array(starts[:-1])).dictionary_decode()
        spaced = pc.binary_join_element_wise("", coded.dictionary, " ")
        listed = self.words(pa.concat_arrays([spaced, first]))
        whole = self.single(texts.filter(pa.array(odd)).to_pylist())
        sizes = [len(ids) for ids in whole] + [1]
        rest = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                        pa.array(np.concatenate([*whole, [END_ID]]).astype(np.uint32)))
        # Of every text: its first word or the whole of it, its other words, the end id.
        distinct = len(coded.dictionary)
        order = np.asarray(coded.indices).astype(np.int64)
        heads = distinct + np.arange(n)
        heads[odd] = distinct + n + np.arange(odd.sum())
        order[starts[:-1]] = heads
        order = np.insert(order, starts[1:], distinct + n + len(whole))
        taken = pa.concat_arrays([listed, rest]).take(pa.array(order))
        bounds = np.asarray(taken.offsets).astype(np.int64)[np.concatenate([[0], starts[1:] + np.arange(1, n + 1)])]
        return np.asarray(taken.values)[bounds[0]:bounds[-1]], bounds - bounds[0]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file; its memory outlives a task."""
    return WordEncoder(path)
