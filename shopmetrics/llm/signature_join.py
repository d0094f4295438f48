"""Groups of similar documents by an exact Jaccard join over signature trees."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.llm.membership import likely_members
from shopmetrics.llm.shingles import BASE, mix, shingle_hashes, text_bytes, word_hashes
from shopmetrics.llm.storage import stored
from shopmetrics.operators.graph import components

# Words in a shingle.
WIDTH = 4
# Shingles that one side of a comparison task holds at most, one document excepted.
CELL_SHINGLES = 1 << 20
# Documents of a large neighbourhood that all others are compared with first.
REPRESENTATIVES = 16
# Children of a tree node, and bits of a signature for each shingle of the largest document.
FANOUT, BITS = 4, 16


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of four words.

    Words are runs of bytes other than ASCII white space, with A-Z lowered. A
    text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    words = word_hashes(text_bytes(text or ""))[1]
    return np.unique(shingle_hashes(words, min(WIDTH, len(words)))) if len(words) else words


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    return tuple(x.sum(dtype=np.uint64).view(np.int64).item() for x in (mix(shingles ^ BASE), mix(shingles)))


def size_levels(percent: int, largest: int) -> list[int]:
    """Where each range of set sizes starts, up to the one after ``largest``'s.

    A similar set is at most in the next range.
    """
    starts = [1]
    while starts[-2:][0] <= largest:
        starts.append(-(-starts[-1] * 100**2 // percent**2))
    return starts


def part_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a set, at least one of which any similar, unequal set has as well.

    Similar sets of one size range differ in a limited number of shingles. Cut
    by hash into more parts than that, they have a part in common. A set near
    the end of its range is cut as the next one's are, too. Parts without
    shingles are left out where a set has so few of them that two similar ones
    must share another part. A set too small to differ from a similar one has
    no signatures, as its equals are known by digest.
    """
    size = len(shingles)
    if 100 * size < percent * (size + 1):
        return np.empty(0, np.uint64)
    starts, mixed, found = size_levels(percent, size), mix(shingles ^ BASE), []
    own = bisect_right(starts, size) - 1
    for level in (own, own + 1) if 100 * size >= percent * starts[own + 1] else (own,):
        largest = -(-starts[level] * 100**2 // percent**2) - 1
        differing = 2 * largest * (100 - percent) // (100 + percent)
        spare = 2 + differing // 12
        parts = np.arange(differing + spare, dtype=np.uint64)
        first = np.searchsorted(shingles, parts * np.uint64(-(-(1 << 64) // len(parts))))
        filled = np.diff(first, append=size) > 0
        names = mix(parts + np.uint64(level << 40))
        found.append(mix(np.add.reduceat(mixed, first[filled]) + names[filled]))
        if len(parts) - filled.sum() >= spare:
            found.append(mix(names[~filled]))
    return np.concatenate(found)


def _prints(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, n_shingles, digest, digest2, signatures) of each text's set."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                sets = [shingle_set(text) for text in part.column(1).to_pylist()]
                digests = [_digest(s) for s in sets]
                columns = [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([d for d, _ in digests], pa.int64()),
                    pa.array([d for _, d in digests], pa.int64()),
                    pa.array([part_signatures(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64())),
                ]
                names = ["doc_id", "n_shingles", "digest", "digest2", "signatures"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(convert, "doc_id long, n_shingles long, digest long, digest2 long, signatures array<long>")


class SignatureTree:
    """Documents as leaves of a tree whose nodes know what lies below them.

    Each node holds the combined bitmap of all shingles below it, the range of
    set sizes, the greatest number of shingles that a document loses to shared
    bits, and the range of group labels. Documents are ordered by their
    smallest shingle hashes, so that similar ones are mostly neighbours.
    """

    def __init__(self, sets: list[np.ndarray], groups: np.ndarray, bits: int):
        self.order = sorted(range(len(sets)), key=lambda i: tuple(sets[i][:3]))
        bitmaps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, i in enumerate(self.order):
            place = sets[i] % np.uint64(bits)
            np.bitwise_or.at(bitmaps[row], (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
        sizes = np.array([len(sets[i]) for i in self.order])
        lost = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        groups = groups[self.order]
        level = (bitmaps, sizes, sizes, lost, groups, groups)
        self.levels = [level]
        while len(level[0]) > 1:
            starts = np.arange(0, len(level[0]), FANOUT)
            combine = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum)
            level = tuple(f.reduceat(column, starts, axis=0) for f, column in zip(combine, level))
            self.levels.append(level)


def _possible(left: tuple, right: tuple, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether documents below nodes ``i`` and ``j`` can be similar and still belong to different groups."""
    (_, least, most, lost, low, high), (_, least2, most2, lost2, low2, high2) = left, right
    smallest = percent * (least[i] + least2[j])
    open_pair = (np.minimum(most[i], most2[j]) * (100 + percent) >= smallest) & ~(
        (low[i] == high[i]) & (low2[j] == high2[j]) & (low[i] == low2[j])
    )
    at = np.flatnonzero(open_pair)
    common = np.bitwise_count(left[0][i[at]] & right[0][j[at]]).sum(axis=1, dtype=np.int64)
    open_pair[at] = (common + np.minimum(lost[i[at]], lost2[j[at]])) * (100 + percent) >= smallest[at]
    return open_pair


def candidate_pairs(left: SignatureTree, right: SignatureTree, percent: int) -> Iterator[tuple[int, int]]:
    """Traverse both trees together; pairs of documents that no bound rules out."""
    if not left.order or not right.order:
        return
    step = max(1, (1 << 20) // left.levels[0][0].shape[1])
    stack = [(len(left.levels) - 1, len(right.levels) - 1, np.array([0]), np.array([0]))]
    while stack:
        up, up2, i, j = stack.pop()
        if len(i) > step:
            stack += [(up, up2, i[s : s + step], j[s : s + step]) for s in range(0, len(i), step)]
            continue
        keep = _possible(left.levels[up], right.levels[up2], i, j, percent)
        i, j = i[keep], j[keep]
        if not len(i):
            continue
        if up == up2 == 0:
            yield from ((left.order[a], right.order[b]) for a, b in zip(i.tolist(), j.tolist()))
            continue
        below = np.arange(FANOUT)
        if up >= up2:
            i, j, up = (i[:, None] * FANOUT + below).ravel(), np.repeat(j, FANOUT), up - 1
            keep = i < len(left.levels[up][0])
        else:
            i, j, up2 = np.repeat(i, FANOUT), (j[:, None] * FANOUT + below).ravel(), up2 - 1
            keep = j < len(right.levels[up2][0])
        stack.append((up, up2, i[keep], j[keep]))


def _links_between(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that join the groups of two tables' documents; pairs within a group are not repeated."""

    def side(table: pa.Table) -> tuple[list[int], list[np.ndarray], np.ndarray]:
        rows = zip(table.column("class").to_pylist(), map(shingle_set, table.column("text").to_pylist()), table.column("group").to_pylist())
        # Where rows repeat an id, the other texts of that id came along.
        rows = [row for row in rows if _digest(row[1])[0] == row[0]]
        return [c for c, _, _ in rows], [s for _, s, _ in rows], np.array([g for _, _, g in rows], np.int64)

    found, (a, sets, groups) = [], side(left)
    b, sets2, groups2 = (a, sets, groups) if right is left else side(right)
    if a and b:
        largest = max(max(map(len, sets)), max(map(len, sets2)))
        bits = max(64, 1 << (BITS * largest - 1).bit_length())
        trees = SignatureTree(sets, groups, bits), SignatureTree(sets2, groups2, bits)
        groups, groups2 = groups.copy(), groups2.copy()
        for i, j in candidate_pairs(*trees, percent):
            if groups[i] == groups2[j]:
                continue
            x, y = sorted((sets[i], sets2[j]), key=len)
            common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            if 100 * common >= percent * (len(x) + len(y) - common):
                found.append((a[i], b[j]))
                old, new = groups[i], groups2[j]
                groups[groups == old] = new
                groups2[groups2 == old] = new
    columns = zip(*found) if found else ([], [])
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])


def _compare(queries: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between queries and other documents of the same neighbourhood.

    Both sides of a neighbourhood are cut into parts of bounded size, and each
    pair of parts is a task of its own.
    """

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("home").agg(F.ceil(F.sum("size") / CELL_SHINGLES).cast("int").alias(name))

    cut = stored(parts(queries, "q_parts").join(parts(others, "o_parts"), "home"), "neighbourhood-parts")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("class"), F.col(f"{own}_parts")).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1))
        columns = ["home", part.alias(own), every.alias(other), "class", "group", "text"]
        # Both sides may stem from one frame, so each gets columns of its own.
        return df.join(cut, "home").select(*columns).toDF("home", own, other, "class", "group", "text")

    left = dealt(queries, "q", "o").groupBy("home", "q", "o")
    right = dealt(others, "o", "q").groupBy("home", "q", "o")
    return left.cogroup(right).applyInArrow(lambda a, b: _links_between(a, b, percent), "a long, b long")


def _neighbourhoods(postings: DataFrame, percent: int) -> DataFrame:
    """(home, class, size, own): in which neighbourhoods each document is compared.

    ``postings`` names the parts (token) of each document's set. Its own
    neighbourhood is its most shared part, together with its order of size. It
    also visits that of any document with which it shares another part, unless
    the other comes to it, so every two documents with a common part meet,
    without a pair being written.
    """
    sharing = postings.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    sharing = stored(sharing.where("low <> high").select("token"), "shared-parts")
    shared = stored(likely_members(postings, "token", sharing).distinct().join(sharing, "token"), "shared-postings")
    shared = shared.join(shared.groupBy("token").agg(F.count("*").alias("members")), "token")
    magnitude = F.floor(F.log2("size")).cast("int")
    homes = shared.groupBy("class", "size").agg(F.max(F.struct("members", "token")).alias("most"))
    homes = homes.select("class", F.xxhash64("most.token", magnitude).alias("home"))
    placed = stored(shared.join(homes, "class").select("token", "class", "size", "home"), "placed-postings")
    ranges = placed.groupBy("token", "home").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    ranges = ranges.withColumnRenamed("home", "other")
    fits = (F.col("size") * 100 >= F.col("least") * percent) & (F.col("most") * 100 >= F.col("size") * percent)
    visits = placed.join(ranges, "token").where((F.col("home") < F.col("other")) & fits)
    visits = visits.select(F.col("other").alias("home"), "class", "size", F.lit(False).alias("own")).distinct()
    return placed.select("home", "class", "size", F.lit(True).alias("own")).distinct().union(visits)


def _with_texts(places: DataFrame, firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``places`` with a text of each one's class. Texts are moved once, however many places they have."""
    at = F.collect_list(F.struct(*[c for c in places.columns if c != "class"])).alias("places")
    wanted = stored(places.join(firsts, "class").groupBy("doc_id", "class").agg(at), "compared-documents")
    texts = likely_members(docs, "doc_id", wanted.select("doc_id")).join(wanted, "doc_id")
    return texts.select("class", "text", F.inline("places"))


def _class_links(docs: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different sets that are similar enough, enough of them to join every group."""
    postings = prints.select(F.explode("signatures").alias("token"), F.col("digest").alias("class"), F.col("n_shingles").alias("size"))
    places = stored(_neighbourhoods(postings, percent).withColumn("group", F.col("class")), "neighbourhoods")
    firsts = likely_members(prints, "digest", places.select("class")).groupBy(F.col("digest").alias("class")).agg(F.min("doc_id").alias("doc_id"))
    firsts = stored(firsts, "first-documents")

    sizes = places.groupBy("home").agg(F.sum("size").alias("shingles"))
    large = stored(sizes.where(F.col("shingles") > CELL_SHINGLES).select("home"), "large-neighbourhoods")
    within = _with_texts(places.join(large, "home", "left_anti").select("home", "class", "group"), firsts, docs).groupBy("home")
    links = stored(within.applyInArrow(lambda a: _links_between(a, a, percent), "a long, b long"), "neighbourhood-links")
    if large.isEmpty():
        return links
    return links.union(_links_of_large(places.join(large, "home", "left_semi"), firsts, docs, percent))


def _links_of_large(places: DataFrame, firsts: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links in neighbourhoods too large for one task: all documents are compared
    with a few of them first, then those outside the largest group with all."""

    def compared(queries: DataFrame, others: DataFrame, name: str) -> DataFrame:
        sides = (df.select("home", "class", "size", "group") for df in (queries, others))
        return stored(_compare(*(_with_texts(side, firsts, docs) for side in sides), percent), name)

    turn = Window.partitionBy("home").orderBy(F.desc("own"), F.xxhash64("class"))
    chosen = places.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= REPRESENTATIVES)
    links = compared(places, chosen, "first-links")

    groups = components(links, "a", "b").toDF("class", "joined")
    grouped = places.join(groups, "class", "left").withColumn("group", F.coalesce("joined", "class"))
    grouped = stored(grouped, "grouped")
    sizes = grouped.groupBy("home", "group").count()
    main = sizes.groupBy("home").agg(F.max(F.struct("count", "group")).alias("most"), F.count("*").alias("groups"))
    main = stored(main.where("groups > 1").select("home", F.col("most.group").alias("main")), "divided-neighbourhoods")
    divided = grouped.join(main, "home")
    return links.union(compared(divided.where(F.col("group") != F.col("main")), divided, "last-links"))


def similar_document_groups(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that share at least ``percent`` % of their four-word shingles, directly or through others.

    The join is exact. Documents with equal sets count as one. Sets are cut by
    hash into more parts than similar sets have differences, so these share a
    whole part and meet in a neighbourhood. There two signature trees are
    traversed together: a pair of nodes is left as soon as the combined bitmaps
    and size ranges show that nothing below can be similar enough. A
    neighbourhood too large for one task is first compared with a few of its
    documents, then only those outside its largest group with all, so that a
    large group of copies is linear work.

    Texts that are null, empty or without words link with nothing. Rows that
    repeat an id are one node, linked by the text of any of them. A row without
    an id has no group. No rows give no rows; further columns are ignored.
    Returns (doc_id, n_shingles, component_id); component_id is the group's
    smallest id.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    prints = stored(_prints(texts, percent), "document-sets")
    named = prints.where("n_shingles > 0 and doc_id is not null")
    links = _class_links(texts.where("doc_id is not null"), named, percent)

    firsts = named.groupBy("digest", "digest2").agg(F.min("doc_id").alias("first"))
    copies = named.join(firsts, ["digest", "digest2"]).where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    ends = links.select("a").union(links.select("b")).distinct().toDF("digest")
    ids = stored(likely_members(named, "digest", ends).join(ends, "digest").groupBy("digest").agg(F.min("doc_id").alias("id")), "linked-documents")
    between = links.join(ids.toDF("a", "id_a"), "a").join(ids.toDF("b", "id_b"), "b").select("id_a", "id_b")
    found = components(between.union(copies), "id_a", "id_b").toDF("doc_id", "component_id")
    return prints.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
