"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.membership import likely_members
from shopmetrics.llm.shingles import BASE, WIDTH, mix, shingle_hashes, text_bytes, word_hashes
from shopmetrics.llm.storage import stored
from shopmetrics.operators.graph import components

# Bands are made of the first minima; the low bits of all of them estimate similarity.
HASHES, BITS = 1024, 2
BANDS, ROWS = 32, 4
# Different representatives that buckets of the same documents choose between.
REPRESENTATIVES = 8
_rng = np.random.default_rng(21)
FACTORS = _rng.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
SHIFTS = _rng.integers(0, 1 << 32, HASHES, np.uint32)
BAND_PLACES = _rng.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of five words.

    Words are runs of bytes other than ASCII white space, with A-Z lowered. A
    text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    words = word_hashes(text_bytes(text or ""))[1]
    return np.unique(shingle_hashes(words, min(WIDTH, len(words)))) if len(words) else words


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys from the minima of all hash functions, and the packed low bits of the minima.

    Bit plane ``i`` holds bit ``i`` of every minimum, 64 of them to a number,
    so that two signatures compare by a few bit operations. Minima are mixed
    first, as their own lowest bits repeat those of the shingles.
    """
    minima = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(high), 128):
        minima = np.minimum(minima, (high[start : start + 128, None] * FACTORS + SHIFTS).min(axis=0))
    banded = minima[: BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
    bands = mix((banded * BAND_PLACES).sum(axis=1, dtype=np.uint64))
    low = mix(minima.astype(np.uint64))
    planes = np.packbits([(low >> np.uint64(i)) & np.uint64(1) for i in range(BITS)], axis=1).view(np.int64).ravel()
    return bands.view(np.int64), planes


def _document_prints(docs: DataFrame) -> DataFrame:
    """One row per document: set size, a 128-bit digest of the set, band keys and bit planes."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                s = shingle_set(text)
                digest = [x.sum(dtype=np.uint64).view(np.int64).item() for x in (s, mix(s ^ BASE))]
                rows.append((doc, len(s), digest, *(signature(s) if len(s) else (none, none))))
            kinds = (pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    names=["doc_id", "n_shingles", "digest", "bands", "planes"],
                )

    return docs.mapInArrow(
        convert, "doc_id long, n_shingles long, digest array<long>, bands array<long>, planes array<long>"
    )


def _shingle_sets(docs: DataFrame) -> DataFrame:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                sets = [shingle_set(text).view(np.int64) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.mapInArrow(convert, "id long, shingles array<long>")


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity from the share of minima whose kept bits agree, less what agrees by chance."""
    words = HASHES // 64
    differ = F.lit(0)
    for word in range(words):
        planes = [F.get(left, F.lit(p * words + word)).bitwiseXOR(F.get(right, F.lit(p * words + word))) for p in range(BITS)]
        any_bit = planes[0]
        for plane in planes[1:]:
            any_bit = any_bit.bitwiseOR(plane)
        differ = differ + F.bit_count(any_bit)
    chance = 2.0**-BITS
    return (1 - differ / F.lit(float(HASHES)) - chance) / (1 - chance)


def _likely(left: str, right: str, percent: int) -> Column:
    """Whether the estimate is less than four standard errors below the threshold."""
    share, chance = percent / 100, 2.0**-BITS
    agree = share + (1 - share) * chance
    slack = 4 * (agree * (1 - agree) / HASHES) ** 0.5 / (1 - chance)
    return estimated_similarity(left, right) >= share - slack


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Of candidate pairs (a, b), those whose full sets are similar enough."""
    needed = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = stored(_shingle_sets(likely_members(docs, "doc_id", needed)).join(needed, "id", "left_semi"), "shingle-sets")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common))
        .select("a", "b")
    )


def _outsiders(shared: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bucket rows with their group so far, and those of them outside their bucket's largest group."""
    groups = components(links, "a", "b").toDF("id", "component")
    placed = shared.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = stored(placed, "placed")
    sizes = placed.groupBy("bucket", "component").count()
    main = sizes.groupBy("bucket").agg(F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("groups"))
    main = main.where("groups > 1").select("bucket", F.col("most.component").alias("main"))
    return placed, placed.join(main, "bucket").where("component <> main")


def _pairs(rows: DataFrame, others: DataFrame, condition: Column) -> DataFrame:
    """Pairs (a, b) of different groups within a bucket that meet a condition."""
    others = others.select("bucket", F.struct(*[c for c in others.columns if c != "bucket"]).alias("other"))
    different = (F.col("id") != F.col("other.id")) & (F.col("component") != F.col("other.component"))
    rows = rows.join(others, "bucket").where(different & condition)
    return rows.select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that share at least ``percent`` % of their five-word shingles, directly or through others.

    Documents with equal sets form a class, for which its smallest id stands.
    Classes that agree on any band of MinHash minima share a bucket and are
    candidates. They are tested in two steps that keep the work of a large group
    small: first every class of a bucket against its representative; then those
    still outside the bucket's largest group against all others of the bucket. So
    no link between different groups is lost. Buckets take turns in whom they
    choose, so that a class that shares several buckets with a large group but is
    unlike one of its members meets others before the second step.

    A pair at the threshold goes unseen with a chance of about 4 in 100,000.
    Texts that are null, empty or without words link with nothing. Rows that
    repeat an id are one node, linked by the text of any of them. A row without
    an id is kept and has no group. Returns (doc_id, n_shingles, component_id,
    kept); component_id is the group's smallest id, kept is true there.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    prints = stored(_document_prints(texts), "document-prints")
    classes = stored(
        prints.where("n_shingles > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("planes").alias("planes")),
        "document-classes",
    )
    places = classes.select("id", F.explode("bands").alias("bucket"))
    several = places.groupBy("bucket").count().where("count > 1").select("bucket")
    shared = likely_members(places, "bucket", several).join(several, "bucket").join(classes.select("id", "planes", "bands"), "id")
    shared = stored(shared.withColumn("component", F.col("id")), "shared-buckets")

    likely = _likely("planes", "other.planes", percent)
    turn = F.xxhash64("id", F.pmod("bucket", F.lit(REPRESENTATIVES)))
    row = F.struct("id", "component", "planes")
    first = shared.groupBy("bucket").agg(F.min_by(row, turn).alias("other")).select("bucket", "other.*")
    tested = stored(_pairs(shared, first, likely), "first-pairs")
    links = stored(_confirmed(tested, texts, percent), "first-links")

    placed, rest = _outsiders(shared.drop("component"), links)
    # Two classes may share several buckets, and both be outside the largest group there.
    first_shared = F.array_min(F.array_intersect("bands", "other.bands")) == F.col("bucket")
    one_way = (F.col("other.component") == F.col("main")) | (F.col("id") < F.col("other.id"))
    last = _pairs(rest, placed, one_way & likely & first_shared).join(tested, ["a", "b"], "left_anti")
    links = links.union(_confirmed(stored(last, "last-pairs"), texts, percent))

    same = prints.where("n_shingles > 0").join(classes.select("digest", "id"), "digest").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    repeated = same.where("a <> b")
    found = components(links.union(repeated), "a", "b").toDF("doc_id", "component_id")
    return prints.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )
