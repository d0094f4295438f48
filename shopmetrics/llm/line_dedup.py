"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.membership import likely_members, sure_outsiders
from shopmetrics.llm.storage import stored

# Words in a token.
WIDTH = 5
# Tokens are counted in this many groups by hash, however many there are.
COUNT_GROUPS = 1 << 16
# 64-bit numbers in the bitmap of a line's tokens.
BITMAP_WORDS = 8
# Shared tokens of a line that show whether two lines have met already.
RAREST = 16


def line_tokens(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, tokens) for every line with words.

    Words are runs of characters other than ASCII white space, with A-Z
    lowered. A token is the hash of five words in a row; a line of one to four
    words has all its words as its only token.
    """
    plain = F.translate("text", ascii_uppercase + "\t\v\f\r", ascii_lowercase + " " * 4)
    # A plain explode would have its array made once more, to see whether it is empty.
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode_outer(F.split(plain, "\n")).alias("line_no", "line"))
    words = F.array_remove(F.split("line", " "), "")
    hashed = lines.select("doc_id", "line_no", F.transform(words, lambda word: F.xxhash64(word)).alias("words"))
    last = F.size("words") - WIDTH
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WIDTH)]))
    tokens = F.when(last >= 0, runs).otherwise(F.array(F.xxhash64(F.size("words"), "words")))
    return hashed.where(F.size("words") > 0).select("doc_id", "line_no", tokens.alias("tokens"))


def _group(token: Column) -> Column:
    return token.bitwiseAND(F.lit(COUNT_GROUPS - 1)).cast("int")


def token_frequencies(docs: DataFrame) -> bytes:
    """How many tokens of all texts fall in each group, as twice the binary logarithm.

    A token is no more frequent than its group, and one that makes up a
    noticeable share of all tokens stands out at any size of the table.
    """
    tokens = line_tokens(docs).select(F.explode_outer("tokens").alias("token"))
    counts = tokens.groupBy(_group(F.col("token")).alias("group")).count()
    frequencies = bytearray(COUNT_GROUPS)
    for group, frequency in counts.select("group", F.floor(2 * F.log2("count")).cast("int")).collect():
        frequencies[group] = frequency
    return bytes(frequencies)


def line_sets(docs: DataFrame, frequencies: bytes) -> DataFrame:
    """(line, tokens) for every line with words: its distinct tokens, rarest first.

    Tokens get their frequency as their first byte, so that sorting them sorts by rarity.
    """

    def ranked(token: Column) -> Column:
        frequency = F.ascii(F.substring(F.lit(frequencies), _group(token) + 1, F.lit(1)).cast("string"))
        return F.shiftleft(frequency.cast("long"), 56).bitwiseOR(F.shiftrightunsigned(token, 8))

    tokens = F.sort_array(F.array_distinct(F.transform("tokens", ranked)))
    return line_tokens(docs).select(F.struct("doc_id", "line_no").alias("line"), tokens.alias("tokens"))


def line_prefixes(docs: DataFrame, frequencies: bytes, percent: int) -> DataFrame:
    """The size of each line's set, a digest of it, and its rarest tokens.

    Two sets that are similar enough share one of these tokens.
    """
    length = F.floor(F.size("tokens") * (100 - percent) / 100).cast("int") + 1
    return line_sets(docs, frequencies).select(
        "line", F.size("tokens").alias("size"), F.xxhash64("tokens").alias("digest"), F.slice("tokens", 1, length).alias("prefix")
    )


def _possible(percent: int) -> Column:
    """Length and positional filter for two lines with a common token.

    They share at most the shorter rest from that token on, and before it the
    shorter of the two beginnings.
    """
    most = F.least(F.col("size") - F.col("place"), F.col("other.size") - F.col("other.place")) + F.least("place", "other.place")
    return most * (100 + percent) >= percent * (F.col("size") + F.col("other.size"))


def _bits(tokens: Column) -> Column:
    """A bitmap with a bit set for every token."""

    def with_bit(bits: Column, token: Column) -> Column:
        place = token.bitwiseAND(F.lit(63)).cast("int")
        return bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))

    def word(number: int) -> Column:
        own = F.filter(tokens, lambda token: F.shiftright(token, 6).bitwiseAND(F.lit(BITMAP_WORDS - 1)) == number)
        return F.aggregate(own, F.lit(0).cast("long"), with_bit)

    return F.array(*map(word, range(BITMAP_WORDS)))


def _alike(percent: int) -> Column:
    """Bitmap filter: a bit that only one of two lines has stands for a token at least that the other lacks."""

    def most_common(size: str, bits: str, others: str) -> Column:
        lacking = F.lit(0)
        for i in range(BITMAP_WORDS):
            lacking = lacking + F.bit_count(F.get(bits, F.lit(i)).bitwiseAND(F.bitwise_not(F.get(others, F.lit(i)))))
        return F.col(size) - lacking

    most = F.least(most_common("size", "bits", "other.bits"), most_common("other.size", "other.bits", "bits"))
    return most * (100 + percent) >= percent * (F.col("size") + F.col("other.size"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The later lines of those pairs (line, earlier) whose full sets are similar enough."""
    common = F.size(F.array_intersect("tokens", "earlier_tokens"))
    return (
        pairs.join(sets.select("line", "tokens"), "line")
        .join(sets.select(F.col("line").alias("earlier"), F.col("tokens").alias("earlier_tokens")), "earlier")
        .where(100 * common >= percent * (F.size("tokens") + F.size("earlier_tokens") - common))
        .select("line")
        .distinct()
    )


def _later_copies(prefixes: DataFrame) -> DataFrame:
    """(line) for every line whose set an earlier line has as well."""
    same = ["digest", "size", "rarest"]
    whole = prefixes.select("line", "digest", "size", F.get("prefix", F.lit(0)).alias("rarest"))
    firsts = whole.groupBy(same).agg(F.min("line").alias("first"), F.max("line").alias("last")).where("first < last")
    return whole.join(firsts, same).where("line > first").select("line").distinct()


def _shared_postings(prefixes: DataFrame, copies: DataFrame, percent: int) -> DataFrame:
    """(token, line, size, place) for rare tokens that different sets share; only the first line of equal sets has any."""
    # Sets that are smaller are similar to equal sets only.
    several = prefixes.where(100 * F.col("size") >= percent * (F.col("size") + 1))
    tokens = several.select("digest", F.explode("prefix").alias("token"))
    common = tokens.groupBy("token").agg(F.min("digest").alias("one"), F.max("digest").alias("other")).where("one <> other")
    common = stored(common.select("token"), "common-tokens")
    parts = several.select("line", "size", F.posexplode("prefix").alias("place", "token"))
    shared = likely_members(parts, "token", common).join(common, "token")
    return shared.join(copies, "line", "left_anti").select("token", "line", "size", "place")


def repeated_lines(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(line) for every line at least ``percent`` % similar to an earlier one; a line is (doc_id, line_no).

    Similarity is the share of common tokens among all tokens of both lines.
    Of lines with equal sets all but the first go at once. The others become
    candidates by a shared rare token. First each is compared with one line: of
    the earliest lines with each of its tokens, the one that shares most of
    them. That settles most of any large group in linear work. Then those still
    standing are compared with all earlier lines that have one of their tokens.
    """
    frequencies = token_frequencies(docs)
    prefixes = stored(line_prefixes(docs, frequencies, percent), "line-prefixes")
    copies = stored(_later_copies(prefixes), "copied-lines")
    postings = stored(_shared_postings(prefixes, copies, percent), "shared-postings")

    rarest = F.slice(F.sort_array(F.collect_set("token")), 1, RAREST)
    needed = stored(postings.groupBy("line").agg(rarest.alias("rarest")), "shared-lines")
    sets = line_sets(likely_members(docs, "doc_id", needed.select("line.doc_id")), frequencies)
    sets = likely_members(sets, "line", needed.select("line")).join(needed, "line").dropDuplicates(["line"])
    sets = stored(sets.withColumn("bits", _bits(F.col("tokens"))), "line-sets")

    later = F.col("other.line") < F.col("line")
    first = postings.groupBy("token").agg(F.min(F.struct("line", "size", "place")).alias("other"))
    tested = (
        postings.join(first, "token")
        .where(later & _possible(percent))
        .groupBy("line", F.col("other.line").alias("earlier"))
        .count()
        .groupBy("line")
        .agg(F.max_by("earlier", F.struct("count", "earlier")).alias("earlier"))
    )
    near = stored(_confirmed(stored(tested, "first-pairs"), sets, percent), "near-lines")

    marked = postings.join(sets.select("line", "bits", "rarest"), "line")
    others = marked.select("token", F.struct("line", "size", "place", "bits", "rarest").alias("other"))
    # Lines with several common tokens meet at the rarest of them, and again only if it isn't in both lists.
    first_shared = F.coalesce(F.array_min(F.array_intersect("rarest", "other.rarest")) >= F.col("token"), F.lit(True))
    pairs = (
        marked.join(near, "line", "left_anti")
        .join(others, "token")
        .where(later & _possible(percent) & first_shared & _alike(percent))
        .select("line", F.col("other.line").alias("earlier"))
        .distinct()
    )
    return copies.union(near).union(_confirmed(stored(pairs, "last-pairs"), sets, percent))


def remove_repeated_lines(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Documents without the lines that nearly repeat an earlier line.

    Earlier means in a document with a smaller doc_id, or further up in the
    same one. Lines of one to four words go if an earlier line has the same
    words. Lines without words stay, as do documents without an id. A null text
    stays null. Rows that repeat a document count as one and are treated alike.
    Returns the given columns with the shortened text, and removed_lines, their
    number.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    removed = (
        repeated_lines(texts, percent)
        .groupBy(F.col("line.doc_id").alias("_document"))
        .agg(F.collect_set("line.line_no").alias("_removed"))
    )
    removed = stored(removed, "removed-lines")
    # Documents that surely keep all their lines aren't moved.
    shortened = likely_members(docs, "doc_id", removed.select("_document"))
    whole = sure_outsiders(docs, "doc_id", removed.select("_document"))
    marked = shortened.join(removed, shortened["doc_id"] == F.col("_document"), "left").withColumn(
        "_lines", F.when(F.col("_removed").isNotNull(), F.split(shortened["text"], "\n"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_removed")
    text = F.when(
        F.col("_removed").isNotNull(), F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    ).otherwise(shortened["text"])
    columns = [c for c in docs.columns if c != "removed_lines"]
    changed = marked.select(
        *[text.alias(c) if c == "text" else shortened[c] for c in columns],
        F.coalesce(F.size("_removed"), F.lit(0)).alias("removed_lines"),
    )
    return changed.union(whole.select(*columns, F.lit(0).alias("removed_lines")))
