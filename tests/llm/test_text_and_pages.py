import io
import os
import re

import pytest
import zstandard

import corpus_pipeline
from shopmetrics.llm import queries
from shopmetrics.llm.quality_model import fit_quality_model, quality_score
from shopmetrics.llm.secret_scan import find_secrets, redact_secrets, trigram_query
from shopmetrics.llm.url_filter import UrlRule, filter_urls
from shopmetrics.llm.warc_archive import archive_round_trip, parse_record, read_frames, warc_record, write_frames

# All credentials below are made up for the tests.
KEY = "AKIA" + "ABCDEFGH12345678"


def test_trigram_queries():
    assert trigram_query("[0-9a-f]{16,}") == []
    assert trigram_query("AKIA[A-Z0-9]+") == [frozenset({"aki", "kia"})]
    assert trigram_query("(?i:token|api_?key)=x") == sorted(
        [frozenset({"tok", "oke", "ken", "en=", "n=x"}), frozenset({"api", "pik", "ike", "key", "ey=", "y=x"}),
         frozenset({"api", "pi_", "i_k", "_ke", "key", "ey=", "y=x"})], key=sorted)


def test_secrets_equal_a_plain_scan(spark):
    texts = [
        f"é😀 token = 'abcdefghijkl' {KEY} and {KEY}",
        "PassWord:abcdefghijk secret=ABCDEFGHIJKLMNOP",
        "token=secret:ABCDEFGHIJKLMNOP",
        "api_key=0123456789abcdef0123456789abcdef, apikey = short",
        "0123456789abcdef", "AKIA", "", None, "x" * 50_000 + KEY, "no secrets here",
    ]
    patterns = (
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    docs = spark.createDataFrame([(i % 8 or None, t, str(i)) for i, t in enumerate(texts)], "doc_id long, text string, kinds string")
    for row in find_secrets(docs).collect():
        text = texts[int(row.kinds)] or ""
        want = sorted(
            (m.start(), place, kind, m.end())
            for place, (kind, pattern, group, least) in enumerate(patterns)
            for m in re.finditer(pattern, text)
            if len(m[group]) >= least
        )
        assert [tuple(s) for s in row.secrets] == [(start, kind, end) for start, _, kind, end in want]
    hidden = {int(r.kinds): r.text for r in redact_secrets(docs).collect()}
    assert hidden[0] == "é😀 [secret]' [secret] and [secret]"
    assert hidden[3] == "[secret], apikey = short"
    assert hidden[7] is None and hidden[9] == texts[9]


def test_quality_model_separates_held_out_texts(spark):
    good = [f"the quiet river runs past house {i} and the old mill" for i in range(60)]
    bad = [f"win$$$ click### now%%% offer{i}&&& free***" for i in range(60)]
    rows = [(i, text, "x") for i, text in enumerate(good + bad)] + [(500, None, "x"), (501, "", "x"), (None, "the river", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3] + [(7, None), (None, 1)], "doc_id long, quality int")
    scored = {r[0]: r[1] for r in docs.select("doc_id", quality_score(docs, fit_quality_model(docs, labels))).collect()}
    assert min(scored[i] for i in range(0, 60, 3)) > max(scored[i] for i in range(60, 120, 3))
    assert all(0 <= score <= 1 for score in scored.values()) and scored[500] == scored[501]
    assert fit_quality_model(docs, labels.limit(0)).score("any") == 0.5


def test_archived_pages_come_back(spark):
    long = "<p>" + "ü" * 100
    pages = [(5, "http://a/", long), (3, None, long), (9, "x\r\ny: z", long), (4, "u", "small"), (6, "u", "small"), (7, "u", None), (None, "u", long)]
    rows = pages + [(100 + i, f"http://b/{i}", f"<html>page {i} " + "text " * 50) for i in range(400)]
    back = {r.page_id: r for r in archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(back) == len(rows)
    for page, _, html in rows:
        revisit = html == long and page != 3
        assert back[page].record_type == ("revisit" if revisit else "response")
        assert back[page].refers_to == (3 if revisit else None)
        assert back[page].payload_bytes == len((html or "").encode())
        assert revisit or back[page].payload == (html or "").encode()


def test_damaged_archives_are_refused():
    records = [warc_record(i, "u", f"page {i}" * 40, "0", None) for i in range(300)]
    out = io.BytesIO()
    write_frames(out, iter(records))
    data = out.getvalue()
    assert data[:4] == bytes.fromhex("5d2a4d18")
    assert list(read_frames(io.BytesIO(data), chunk=100)) == records
    with pytest.raises(ValueError, match="ends within a record"):
        list(read_frames(io.BytesIO(data[:-3])))
    assert list(read_frames(io.BytesIO(zstandard.compress(records[0])))) == records[:1]
    for broken in (records[0][:-5], records[0].replace(b"WARC/1.1", b"WARC/9"), records[0].replace(b"WARC-Type", b"Kind")):
        with pytest.raises(ValueError):
            parse_record(broken)


def test_url_decisions_reach_aliases(spark):
    rules = [UrlRule("bad.org", "/", "block"), UrlRule("ok.bad.org", "/", "allow"), UrlRule("com", "/x", "block")]
    link = '<link href="{}" rel="canonical">'.format
    pages = [
        (1, "http://BAD.org/a?q#f", None),
        (2, "https://ok.bad.org/", ""),
        (3, "http://one.net/p", link("http://two.net/p/")),
        (4, "https://two.net/p#top", '<META http-equiv=refresh content="0; url=//bad.org/z">'),
        (5, "http://three.net/d/e", link("f")),
        (6, "http://three.net/d/f/", link("http://bad.org/z2")),
        (7, "http://three.net/d/f", link("http://ok.bad.org/y")),
        (8, "nothing", link("http://bad.org/")),
        (9, None, link("http://bad.org/")),
        (10, "http://a.com/xy", link("http://ok.bad.org/y")),
        (10, "http://a.com/xy", link("http://ok.bad.org/y")),
    ]
    docs = spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(docs, rules).collect()}
    assert got == {
        1: ("bad.org", "/a", "bad.org/", "block"),
        2: ("ok.bad.org", "/", "ok.bad.org/", "allow"),
        3: ("one.net", "/p", None, "block"),
        4: ("two.net", "/p", None, "block"),
        5: ("three.net", "/d/e", None, "allow"),
        6: ("three.net", "/d/f/", None, "allow"),
        7: ("three.net", "/d/f", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("a.com", "/xy", "com/x", "block"),
    }


def test_copies_left_with_blank_lines_are_dropped(spark):
    text = "one two three four five\n\nHome\n \t\r\n\u3000\nsix seven eight nine ten"
    rows = [(1, text, 0), (2, text, 0), (3, "\n", 0), (4, None, 0), (5, f"{text}\nnew", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {row.doc_id: row.text for row in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert got == {1: text, 3: "\n", 4: None, 5: "\n \t\r\nnew"}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_pipeline_stages_keep_the_columns(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = queries.read_table(spark, root, "documents")
    columns, odd = docs.columns, docs.limit(3).selectExpr("doc_id + 100000 as doc_id", "null as text", "lang", "source", "n_chars")
    docs = docs.union(odd).union(docs.limit(2))
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs.count(), stage(spark, docs, root).checkpoint()
        assert docs.count() > 0.7 * before
        if stage is not corpus_pipeline.pack_sequences:
            assert docs.columns == columns
