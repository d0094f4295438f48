"""Byte-pair encoding and decoding with a vocabulary of lower-case words."""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# Stands for the mark of a word's end; byte-level text has no blanks of its own.
END = " "
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter of each byte: itself where Latin-1 prints it, else the next letter from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


class WordBpe:
    """Encoder and decoder for a tokenizer file with a word-end mark.

    Supports the file's own text treatment: special tokens first, then Unicode
    composition, lower case and a split into words. The ids of up to
    ``remembered`` words are kept, as most words of a text are frequent ones.
    """

    def __init__(self, path: str, remembered: int = 500_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        mark = model["end_of_word_suffix"]
        inner = lambda token: token.removesuffix(mark) + END if token.endswith(mark) else token
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        self.ranks = {(inner(a), inner(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.ids = {inner(token): i for token, i in model["vocab"].items()}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = {i: token for token, i in (*model["vocab"].items(), *self.special.items())}
        self.words = regex.compile(next(
            part["pattern"]["Regex"] for part in spec["pre_tokenizer"]["pretokenizers"] if part["type"] == "Split"
        ))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        self.remembered, self.known = remembered, {}

    def split(self, word: str) -> list[str]:
        """Merge a word's letters, lowest rank first, leftmost among equals.

        ``bounds`` holds where parts begin and ``ranks`` the rank of each part
        with the next. A merge deletes one boundary and renews two ranks.
        """
        if len(word) > 200:
            return self._split_long(word)
        bounds = [*range(len(word) - 1), len(word)]
        rank = lambda i: self.ranks.get((word[bounds[i] : bounds[i + 1]], word[bounds[i + 1] : bounds[i + 2]]), NEVER)
        ranks = [rank(i) for i in range(len(bounds) - 2)]
        while ranks and (least := min(ranks)) < NEVER:
            i = ranks.index(least)
            del bounds[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank(i)
            if i:
                ranks[i - 1] = rank(i - 1)
        return [word[a:b] for a, b in zip(bounds, bounds[1:])]

    def _split_long(self, word: str) -> list[str]:
        """The same merges with a heap, for words whose repeated scans would take too long."""
        parts = [*word[:-2], word[-2:]]
        before, after = [*range(-1, len(parts) - 1)], [*range(1, len(parts) + 1)]
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                pair = parts[i], parts[after[i]]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], i, pair))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < len(parts) and (parts[i], parts[j]) == pair:
                parts[i], parts[j], after[i] = pair[0] + pair[1], "", after[j]
                if after[i] < len(parts):
                    before[after[i]] = i
                offer(before[i])
                offer(i)
        return [part for part in parts if part]

    def _word_ids(self, word: str) -> bytes:
        if len(self.known) >= self.remembered:
            self.known.clear()
        letters = "".join(map(self.letters.__getitem__, word.encode()))
        ids = self.known[word] = np.array([self.ids[part] for part in self.split(letters + END)], "<i4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian 32-bit integers."""
        found = []
        for piece in self.specials.split(text) if self.specials else [text]:
            if piece in self.special:
                found.append(np.array([self.special[piece]], "<i4").tobytes())
                continue
            # A final sigma keeps its plain form, as letters are lowered one by one.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            get = self.known.get
            found += [get(word) or self._word_ids(word) for word in self.words.findall(piece)]
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids with a blank between each two."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def load_word_bpe(path: str) -> WordBpe:
    """One tokenizer, with the words it remembers, for all tasks of a worker process."""
    return WordBpe(path)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    A null text counts as empty and gives no ids and an empty decoded text.
    Rows stay as they are, repeated ones too. Returns ``id_col``, ids, decoded.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_word_bpe(tokenizer_path)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [np.frombuffer(bpe.encode(text or ""), "<i4") for text in part.column(1).to_pylist()]
                decoded = pa.array(map(bpe.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), decoded], names=[id_col, "ids", "decoded"]
                )

    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(
        convert, f"`{id_col}` long, ids array<int>, decoded string"
    )
