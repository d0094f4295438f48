"""Rearrange texts so that a model learns to fill in their middle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks before the three pieces of a text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A unit is a word with the white space before it, or white space at the end.
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
# A byte that UTF-8 never has.
BREAK = b"\xff"
# Texts are taken together up to about this many bytes.
BLOCK = 1 << 24


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most about ``BLOCK`` bytes of text, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_pieces(texts: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """Unit counts of the texts, and their prefixes, middles and suffixes.

    The cuts lie after ``x % (n + 1)`` of a text's n units for each of the two
    numbers given with it; the smaller one ends the prefix.
    """
    marked = pc.replace_substring_regex(texts.cast(pa.binary()), UNIT.encode(), b"\\0" + BREAK)
    units = pc.split_pattern(marked, BREAK)
    counts = pc.subtract(pc.list_value_length(units), 1)  # a break ends every unit, so an empty part is last
    cuts = [pc.subtract(x, pc.multiply(pc.divide(x, pc.add(counts, 1)), pc.add(counts, 1))) for x in (first, second)]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

    parent = pc.list_parent_indices(units)
    starts = pc.cast(units.offsets, pa.int64())
    ordinal = pc.subtract(pa.array(np.arange(starts[0].as_py(), starts[-1].as_py())), starts.take(parent))
    after_low = pc.greater_equal(ordinal, low.take(parent))
    after_high = pc.greater_equal(ordinal, high.take(parent))
    roles = [pc.invert(after_low), pc.and_(after_low, pc.invert(after_high)), after_high]
    values, pieces = pc.list_flatten(units), []
    for role in roles:
        sizes = np.bincount(parent.filter(role).to_numpy(), minlength=len(texts))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), values.filter(role))
        pieces.append(pc.binary_join(lists, b"").cast(pa.string()))
    return counts, pieces


def _arrange(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Columns text, wanted form, first and second cut number, in place of which stand the results."""
    texts = pc.fill_null(batch.column(0), "")
    counts, (prefix, middle, suffix) = split_pieces(texts, batch.column(2), batch.column(3))
    plain = pc.equal(pc.binary_length(texts), 0)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = pc.or_(plain, pc.match_substring(texts, mark))
    form = pc.if_else(plain, "plain", batch.column(1))
    join = pc.binary_join_element_wise
    mark = {name: pa.scalar(name) for name in (PREFIX, SUFFIX, MIDDLE, "")}
    psm = join(mark[PREFIX], prefix, mark[SUFFIX], suffix, mark[MIDDLE], middle, mark[""])
    spm = join(mark[SUFFIX], suffix, mark[PREFIX], prefix, mark[MIDDLE], middle, mark[""])
    changed = pc.not_equal(form, "plain")
    output = pc.if_else(changed, pc.if_else(pc.equal(form, "psm"), psm, spm), texts)
    lengths = [pc.if_else(changed, pc.utf8_length(piece).cast(pa.int64()), None) for piece in (prefix, middle)]
    return [output, form, counts.cast(pa.int64()), *lengths]


def fill_in_middle(
    docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Move the middle of some texts to their end, with marks before each piece.

    ``percent`` of the texts are cut at two random places between units, and of
    those ``spm_percent`` put the suffix before the prefix. The draw depends on
    the seed and the document's id only, so a rerun and any partitioning give
    the same result. A text that is empty or already has a mark stays plain.

    A null text counts as empty; rows that repeat an id are drawn alike; a row
    without an id is drawn by the seed alone. No rows give no rows.
    Returns (doc_id, text, form, units, prefix_chars, middle_chars): form is
    plain, psm or spm, and lengths are in characters, null for plain texts.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_col].cast("string"), F.lit(""))), 256)

    def number(place: int) -> Column:
        return F.conv(F.substring(drawn, 8 * place + 1, 8), 16, 10).cast("long")

    form = F.when(number(2) % 100 >= percent, "plain").when(number(3) % 100 < spm_percent, "spm").otherwise("psm")
    rows = docs.select(docs[text_col].alias("text"), form.alias("form"), number(0), number(1), docs[id_col].alias("doc_id"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text", "form", "units", "prefix_chars", "middle_chars"]
        for batch in batches:
            for part in _slices(batch, 0):
                yield pa.RecordBatch.from_arrays([part.column(4), *_arrange(part)], names=names)

    return rows.mapInArrow(
        convert, f"doc_id {id_type}, text string, form string, units long, prefix_chars long, middle_chars long"
    )


def restored_text(text: Column, form: Column) -> Column:
    """The text as it was before :func:`fill_in_middle`, from its result and form."""
    head, middle = F.split_part(text, F.lit(MIDDLE), F.lit(1)), F.split_part(text, F.lit(MIDDLE), F.lit(2))
    psm = F.concat(F.substr(F.split_part(head, F.lit(SUFFIX), F.lit(1)), F.lit(len(PREFIX) + 1)), middle, F.split_part(head, F.lit(SUFFIX), F.lit(2)))
    spm = F.concat(F.split_part(head, F.lit(PREFIX), F.lit(2)), middle, F.substr(F.split_part(head, F.lit(PREFIX), F.lit(1)), F.lit(len(SUFFIX) + 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)
