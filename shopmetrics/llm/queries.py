"""Jobs over a folder of text, vector and page tables, one function each.

``root`` is a folder of Parquet tables (``<root>/<table>.parquet``). Tokenizer
files are read from the folder that the environment variable ``TOKENIZER_DIR``
names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.curve_search import nearest_neighbours
from shopmetrics.llm.exact_search import exact_top_k
from shopmetrics.llm.fill_in_middle import fill_in_middle, restored_text
from shopmetrics.llm.line_dedup import remove_repeated_lines
from shopmetrics.llm.near_duplicates import near_duplicate_groups
from shopmetrics.llm.packing import pack_documents
from shopmetrics.llm.quality_model import fit_quality_model, quality_score
from shopmetrics.llm.secret_scan import find_secrets
from shopmetrics.llm.signature_join import similar_document_groups
from shopmetrics.llm.url_filter import UrlRule, filter_urls
from shopmetrics.llm.warc_archive import archive_round_trip
from shopmetrics.llm.whitening import whiten
from shopmetrics.llm.word_bpe import encode_and_decode
from shopmetrics.llm.workers import ship_package
from shopmetrics.sources import feeds


# Scores from this on count as good text.
GOOD_QUALITY = 0.3

URL_RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return feeds.read_table(spark, root, name)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten best rows for every hundredth vector, by integer inner product."""
    return exact_top_k(read_table(spark, root, "embeddings"), F.col("id") % 100 == 0, k=10)


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest rows found for every twentieth vector."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("id") % 20 == 0, k=20)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where credentials stand in each document, and how many of each kind."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, ("assign", "access", "hex")), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )


def held_out():
    """A fifth of all documents, never used for learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good each document's text is, learned from the labels of four fifths."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_table(spark, root, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What web archives hold of each page, read back from the archives written."""
    return archive_round_trip(read_table(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def lines_once(spark: SparkSession, root: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one."""
    return remove_repeated_lines(read_table(spark, root, "documents")).select("doc_id", "removed_lines", "text")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be used, and by which rule."""
    return filter_urls(read_table(spark, root, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's word-level ids and of the text decoded from them."""
    encoded = encode_and_decode(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the 16 leading components, with unit variance: one row for each component.

    Components are rounded down to 64ths first. A vector with a null or
    non-finite component, or one too great for that, is left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.try_add(F.floor(64 * x.cast("double")), F.lit(1_000_000)))
    rows = read_table(spark, root, "embeddings").where(finite).select("vec_id", steps.alias("embedding"))
    white = whiten(rows, components=16)
    return white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "one")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.col("fitted_rows").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"),
        F.col("one.whitened").alias("whitened"),
        F.col("one.explained").alias("explained"),
        "identity_error",
    )


def middle_filling_texts(spark: SparkSession, root: str) -> DataFrame:
    """How each text was rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    changed = fill_in_middle(read_table(spark, root, "documents"))
    return changed.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of documents with nearly the same four-word shingles that each document belongs to."""
    return similar_document_groups(read_table(spark, root, "documents"))
