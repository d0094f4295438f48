import random
import re

import numpy as np
import pytest

from shopmetrics.llm import signature_join
from shopmetrics.llm.signature_join import SignatureTree, candidate_pairs, part_signatures, similar_document_groups

SCHEMA = "doc_id long, text string, component_id string"


def word(pick):
    return "".join(pick.choices("abcdefgh", k=4))


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def made_texts():
    """Groups of copies with a few words changed, some at the threshold, and texts that share a passage."""
    pick = random.Random(8)
    texts, passage = [], " ".join(word(pick) for _ in range(40))
    for size in (1, 2, 5, 80):
        for length in (6, 24, 100, 400):
            base = [word(pick) for _ in range(length)]
            for _ in range(size):
                copy = list(base)
                for _ in range(pick.randint(0, max(1, length // 30))):
                    copy[pick.randrange(length)] = word(pick)
                texts.append(" ".join(copy[: length - pick.randint(0, length // 8)]))
    texts += [f"{' '.join(word(pick) for _ in range(10))} {passage}" for _ in range(60)]
    texts += [texts[-1]] * 20 + [None, "", " \n", "one two", "One  TWO", "one two three", "É a b c d", "é a b c d"]
    pick.shuffle(texts)
    return texts


@pytest.mark.parametrize("cell", [signature_join.CELL_SHINGLES, 2000])
def test_groups_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(signature_join, "CELL_SHINGLES", cell)
    rows = [(3 * i - 40, text, "x") for i, text in enumerate(made_texts())]
    sets = {i: shingles(text) for i, text, _ in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            common = len(sets[a] & sets[b])
            if group[a] != group[b] and common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame(rows + rows[:2] + [(None, "one two", "x")], SCHEMA)
    got = similar_document_groups(docs).collect()
    assert len(got) == len(rows) + 3
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert tuple(row) == (row.doc_id, len(sets[row.doc_id]), group[row.doc_id])


def test_trees_lose_no_similar_pair():
    rng = np.random.default_rng(4)
    sets = []
    for size in (6, 8, 50, 60, 300):
        base = rng.integers(0, 1 << 63, size, np.uint64)
        for _ in range(9):
            copy = base.copy()
            copy[rng.integers(0, size, size // 10)] = rng.integers(0, 1 << 63, size // 10, np.uint64)
            sets.append(np.unique(copy))
    apart = np.arange(len(sets))
    left, right = SignatureTree(sets[::2], apart[::2], 512), SignatureTree(sets[1::2], apart[1::2], 512)
    found = set(candidate_pairs(left, right, 85))
    for i, a in enumerate(sets[::2]):
        for j, b in enumerate(sets[1::2]):
            common = len(np.intersect1d(a, b))
            if 100 * common >= 85 * (len(a) + len(b) - common):
                assert (i, j) in found
    assert len(found) < len(sets[::2]) * len(sets[1::2]) / 2


def test_similar_sets_have_a_part_in_common():
    rng = np.random.default_rng(5)
    for size in [*range(1, 60), *rng.integers(60, 3000, 300)]:
        # Swap as many shingles, or drop as many, as the threshold allows.
        swapped, dropped = size * 15 // 185, size * 15 // 100
        whole = rng.integers(0, 1 << 63, size + swapped, np.uint64) * np.uint64(2)
        for one, other in ((whole[:size], whole[swapped:]), (whole[:size], whole[: size - dropped])):
            one, other = np.unique(one), np.unique(other)
            if len(one) != len(np.intersect1d(one, other)):
                assert len(np.intersect1d(part_signatures(one, 85), part_signatures(other, 85)))


def test_no_documents(spark):
    assert similar_document_groups(spark.createDataFrame([], SCHEMA)).count() == 0
