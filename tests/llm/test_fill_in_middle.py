import hashlib
import random
import re

from pyspark.sql import functions as F

from shopmetrics.llm.fill_in_middle import fill_in_middle, restored_text

SCHEMA = "doc_id long, text string, form string"
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc, text):
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    drawn = hashlib.sha256(f"42:{doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return text, "plain", n, None, None
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 80:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", n, len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", n, len(prefix), len(middle)


def test_texts_are_rearranged_as_drawn_and_restored(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choices(["a", "É", "中文", "😀", "<", "P>", "\x00", " ", " ", "\n", "\t\r", "\x0b\x0c"], k=k % 40)) for k in range(400)]
    texts += [None, "", " ", "\n\n", "one", " <P> ", "a<S>b", "<M>", "word " * 50_000, "x" * 200_000]
    rows = [(i * 7 - 300, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:2], SCHEMA)
    got = fill_in_middle(docs).withColumn("restored", restored_text(F.col("text"), F.col("form"))).collect()
    assert len(got) == len(rows) + 2
    source = {doc: text for doc, text, _ in rows}
    for doc, *result, restored in got:
        assert tuple(result) == expected(doc, source[doc])
        assert restored == (source[doc] or "")
    assert {row.form for row in got} == {"plain", "spm", "psm"}


def test_rows_without_id_and_no_rows(spark):
    got = fill_in_middle(spark.createDataFrame([(None, "a b c", "x")], SCHEMA)).collect()
    assert len(got) == 1 and got[0].units == 3 and got[0].doc_id is None
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
