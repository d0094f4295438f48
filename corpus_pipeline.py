"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, root): the documents that the stage before it
kept and the folder of source tables. All but the last return the columns of
the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.line_dedup import remove_repeated_lines
from shopmetrics.llm.membership import without_members
from shopmetrics.llm.near_duplicates import near_duplicate_groups
from shopmetrics.llm.packing import pack_documents
from shopmetrics.llm.quality_model import fit_quality_model, quality_score
from shopmetrics.llm.queries import GOOD_QUALITY, held_out, read_table, tokenizer_file
from shopmetrics.llm.secret_scan import redact_secrets
from shopmetrics.llm.storage import stored
from shopmetrics.llm.workers import ship_package


def _recounted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars as the changed text has them."""
    length = F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))
    return changed.select(*[length.alias(c) if c == "n_chars" else c for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    ship_package(spark)
    model = fit_quality_model(docs, read_table(spark, root, "labels").where(~held_out()))
    return docs.where(quality_score(docs, model) >= GOOD_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier line, and documents of which nothing is left."""
    shortened = remove_repeated_lines(docs)
    return _recounted(shortened.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"(?U)\S")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    ship_package(spark)
    copies = stored(near_duplicate_groups(docs).where("not kept").select("doc_id"), "near-copies")
    return without_members(docs, "doc_id", copies)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return _recounted(redact_secrets(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents' tokens into pieces and pack them into training sequences."""
    ship_package(spark)
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("secret scan", hide_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored for the next stage."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.lower().replace(" ", "-"))
    return docs
