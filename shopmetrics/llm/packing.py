"""Pack tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Splits text into words, numbers, marks and white space before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# Blanks in a row from which on a text is split outside the library.
LONG_BLANK = 20_000


class OpenBins:
    """Best-fit packing that keeps a fixed number of bins open.

    Bit ``f`` of ``sizes`` is set while some open bin has ``f`` tokens free, so
    the tightest bin that fits is the lowest set bit from the piece's length
    on. Where nothing fits and all places are taken, the fullest bin closes.
    """

    def __init__(self, size: int, places: int):
        self.size, self.places = size, places
        self.sizes, self.bins = 0, [[] for _ in range(size + 1)]
        self.open = self.made = 0

    def _take(self, least: int) -> tuple[int, int] | None:
        fitting = self.sizes >> least
        if not fitting:
            return None
        free = least + (fitting & -fitting).bit_length() - 1
        taken = self.bins[free].pop()
        if not self.bins[free]:
            self.sizes ^= 1 << free
        self.open -= 1
        return taken, free

    def place(self, length: int) -> tuple[int, int]:
        """The bin a piece goes to and its offset there."""
        found = self._take(length)
        if found is None:
            if self.open == self.places:
                self._take(0)
            found = self.made, self.size
            self.made += 1
        taken, free = found
        if free > length:
            self.bins[free - length].append(taken)
            self.sizes |= 1 << (free - length)
            self.open += 1
        return taken, self.size - free


class ByteBpe:
    """A byte-level tokenizer from a rank file; the id after the last is the end-of-text mark."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        special = {END_OF_TEXT: len(self.ranks)}
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens=special)

    def encode(self, text: str) -> list[int]:
        if len(text) > LONG_BLANK and regex.search(rf"\s{{{LONG_BLANK}}}", text):
            # The library's own split runs out of stack there, so it gets one piece at a time.
            whole = self._encoding(r"(?s).+")
            pieces = regex.findall(f"{regex.escape(END_OF_TEXT)}|{SPLIT_PATTERN}", text)
            return [i for piece in pieces for i in whole.encode(piece, allowed_special="all")]
        if END_OF_TEXT in text:
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)


@lru_cache(maxsize=1)
def load_byte_bpe(ranks_path: str) -> ByteBpe:
    """One tokenizer for all tasks of a worker process."""
    return ByteBpe(ranks_path)


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    size: int = 1024,
    end_id: int = 2,
    places: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of ``size`` tokens.

    Each document's ids are followed by ``end_id``. Only a longer document is
    cut, into full pieces after a first one that takes the remainder. Every
    task packs the rows of its own input split as they come, with ``places``
    bins open; sequences are numbered by task, so no rows move and a repeated
    task gives the same sequences.

    A null text counts as empty and gives one piece of one token. Repeated rows
    are packed each time they occur. Returns one row per piece: ``id_col``,
    piece, start, length, ids (little-endian unsigned 32-bit), sequence_id,
    offset.
    """
    schema = f"`{id_col}` long, piece int, start long, length long, ids binary, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, bins = load_byte_bpe(ranks_path), OpenBins(size, places)
        first_sequence = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), 256):
                yield from pack_rows(batch.slice(start, 256), bpe, bins, first_sequence)

    def pack_rows(batch, bpe, bins, first_sequence):
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = bpe.encode(text or "") + [end_id]
            data = np.array(ids, "<u4").tobytes()
            cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                taken, offset = bins.place(b - a)
                rows.append((doc, piece, a, b - a, data[4 * a : 4 * b], first_sequence + taken, offset))
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
        names = (id_col, "piece", "start", "length", "ids", "sequence_id", "offset")
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(pack, schema)
