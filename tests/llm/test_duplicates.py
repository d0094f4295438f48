import random
import re

from shopmetrics.llm.line_dedup import remove_repeated_lines
from shopmetrics.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id long, text string, component long, removed_lines string"


def word(pick):
    return "".join(pick.choices("abcdefgh", k=4))


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = word(pick)
    return words


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def test_near_duplicate_groups_equal_brute_force(spark):
    pick = random.Random(4)
    texts = []
    for size in (1, 1, 2, 5, 60):
        for length in (30, 80, 200):
            base = [word(pick) for _ in range(length)]
            texts += [" ".join(edited(pick, base, pick.randint(0, length // 25))) for _ in range(size)]
    texts += [texts[-1]] * 30 + [None, "", " \n", "one two", "One  TWO", "one two three", "É a b c d", "é a b c d"]
    pick.shuffle(texts)
    rows = [(3 * i - 40, text, 1, None) for i, text in enumerate(texts)]
    sets = {i: shingles(re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if group[a] != group[b] and similar(sets[a], sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame(rows + rows[:2] + [(None, "one two", 1, None)], SCHEMA)
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows) + 3
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert tuple(row) == (row.doc_id, len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)


def test_repeated_lines_equal_brute_force(spark):
    pick = random.Random(6)
    common = [[word(pick) for _ in range(n)] for n in (4, 5, 9, 30, 60)]
    rows = []
    for doc in range(60):
        lines = [edited(pick, pick.choice(common), pick.choice([0, 0, 1, 2])) for _ in range(pick.randint(0, 4))]
        lines += [[word(pick) for _ in range(pick.randint(0, 20))] for _ in range(3)]
        pick.shuffle(lines)
        rows.append((doc * 7 - 100, "\n".join(" ".join(line) for line in lines), 1, "old"))
    rows += [(900, None, 1, None), (901, "", 1, None)]
    earlier, want = [], {}
    for doc, text, *_ in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            tokens = shingles(line.lower().split())
            if not any(similar(tokens, other) for other in earlier):
                kept.append(line)
            earlier.append(tokens)
        want[doc] = None if text is None else "\n".join(kept)
    unnamed = (None, rows[0][1], 1, None)
    got = remove_repeated_lines(spark.createDataFrame([*rows, unnamed, rows[3]], SCHEMA)).collect()
    assert len(got) == len(rows) + 2
    want[None] = unnamed[1]
    assert all(row.text == want[row.doc_id] for row in got)
    assert sum(row.removed_lines for row in got) > 50


def test_repeated_short_lines_go_and_blank_lines_stay(spark):
    first = "Home\n\nread more\none two three\none two three four\n"
    second = "home\n\nRead  more\nmore read\none two three four\none two three\n \none two"
    docs = spark.createDataFrame([(1, first, 1, None), (2, second, 1, None), (3, first, 1, None)], SCHEMA)
    got = {row.doc_id: (row.text, row.removed_lines) for row in remove_repeated_lines(docs).collect()}
    assert got == {1: (first, 0), 2: ("\nmore read\n \none two", 4), 3: ("\n", 4)}


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(none).count() == 0
    assert remove_repeated_lines(none).count() == 0
