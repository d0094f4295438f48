import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopmetrics.llm.packing import LONG_BLANK, OpenBins, load_byte_bpe, pack_documents
from shopmetrics.llm.word_bpe import encode_and_decode, load_word_bpe

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")


def odd_texts():
    """Made-up texts from letters that tokenizers treat in special ways."""
    letters = " \t\n\r\x0b\x1c\x85\xa0abcXYZ'sSΣσςİıßéÉ가漢123٣½²_-!?‍😀👍🏽\x00ͅह्ｅ"
    pick = random.Random(5)
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 50))) for _ in range(400)]
    return texts + ["", "I'M DON'T", "a" * 900, "ab" * 300, "x<|endoftext|>y <|startoftext|>Z", " " * 3000 + "the end"]


def test_word_ids_and_text_equal_the_library(spark):
    path = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    texts = [*odd_texts(), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in encode_and_decode(docs, path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_long_words_merge_like_short_ones():
    bpe = load_word_bpe(f"{FOLDER}/word_bpe_49k.json")
    for word in ("thethingthatthen" * 12, "a" * 199, "mississippi" * 15):
        assert bpe._split_long(word + " ") == bpe.split(word + " ")


def test_byte_ids_equal_the_library():
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    bpe = load_byte_bpe(f"{FOLDER}/byte_bpe_50k.tiktoken")
    for text in [*odd_texts(), "a<|endoftext|>" + " " * LONG_BLANK + "b's  c"]:
        assert bpe.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_open_bins_take_the_tightest_and_close_the_fullest():
    bins = OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (6, 8, 9)] == [(2, 0), (3, 0), (4, 0)]  # bin 3 closes for bin 4
    assert bins.place(2) == (2, 6)


def test_packed_pieces_restore_documents_and_fill_sequences(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choices(["the", "cat", "sat", "émile"], k=pick.randint(0, 300))) for _ in range(200)]
    texts += [None, "", " ".join(["word"] * 1023), "long " * 5000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    pieces, places = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs.coalesce(2), path).collect():
        assert len(row.ids) == 4 * row.length
        pieces[row.doc_id].append(row)
        places[row.sequence_id].append((row.offset, row.length))
    bpe = load_byte_bpe(path)
    for doc, text in enumerate(texts):
        own = sorted(pieces[doc], key=lambda row: row.piece)
        ids = np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist()
        assert ids == bpe.encode(text or "") + [2]
        assert len(own) == 1 if len(ids) <= 1024 else all(row.length == 1024 for row in own[1:])
        assert [row.start for row in own] == np.cumsum([0, *[row.length for row in own]])[:-1].tolist()
    for spans in map(sorted, places.values()):
        assert spans[0][0] == 0 and sum(spans[-1]) <= 1024
        assert all(a + length == b for (a, length), (b, _) in zip(spans, spans[1:]))
    total = sum(length for spans in places.values() for _, length in spans)
    assert len(places) <= 1.1 * total / 1024 + 2
