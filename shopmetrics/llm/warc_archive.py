"""Write web pages to Zstandard-compressed WARC archives and read them back."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.storage import stored
from shopmetrics.session import new_work_dir

# A skippable frame of this kind at the start of an archive holds its dictionary.
DICTIONARY_FRAME = 0x184D2A5D
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PAGE_ID = "urn:x-page:"


def mark_revisits(pages: DataFrame, smallest: int = 100) -> DataFrame:
    """Add payload, payload_digest and refers_to: the first page with an equal payload, if that is another one.

    Only payloads of at least ``smallest`` bytes are compared; the smallest
    page_id comes first. Rows without an id refer to others but not to each other.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    large = F.octet_length("payload") >= smallest
    firsts = (
        pages.where(large)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    other = large & ~F.col("page_id").eqNullSafe(F.col("first"))
    return pages.join(firsts, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest", F.when(other, F.col("first")).alias("refers_to")
    )


def warc_record(page_id: int | None, url: str | None, payload: str, digest: str, refers_to: int | None) -> bytes:
    """One record: the page as an HTTP response, or a revisit that names the page with the same payload."""
    data = payload.encode("utf-8", "surrogatepass")
    block = HTTP_HEAD + (data if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": len(data),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<{PAGE_ID}{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from sample records, or none where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, samples)
    except zstandard.ZstdError:
        return None


def write_frames(out: BinaryIO, records: Iterator[bytes], samples: int = 256, dictionary_size: int = 32768) -> None:
    """Write the dictionary's frame, then one frame per record.

    The dictionary is learned from the first ``samples`` records.
    """
    first = list(islice(records, samples))
    learned = train_dictionary(first, dictionary_size)
    if learned:
        data = zstandard.compress(learned.as_bytes())
        out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data)
    compressor = zstandard.ZstdCompressor(dict_data=learned, write_checksum=True)
    for record in first:
        out.write(compressor.compress(record))
    for record in records:
        out.write(compressor.compress(record))


def read_frames(source: BinaryIO, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The records of an archive, one per frame; holds one record at a time.

    The dictionary in the leading skippable frame may itself be compressed. An
    archive that ends within a frame raises an error.
    """
    data, dictionary = source.read(8), None
    if int.from_bytes(data[:4], "little") == DICTIONARY_FRAME:
        size = int.from_bytes(data[4:], "little")
        content = source.read(size)
        if len(content) < size:
            raise ValueError("the archive ends within its dictionary")
        if content[:4] == zstandard.FRAME_HEADER:
            content = zstandard.decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or source.read(chunk):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            data = data or source.read(chunk)
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers, by lower-case name, and block of a record.

    Raises an error for a wrong version line, a header without a colon, a
    missing header and a length other than the block's.
    """
    head, blank, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    if not blank or version not in ("WARC/1.0", "WARC/1.1") or not all(":" in line for line in lines):
        raise ValueError(f"not a WARC record: {head[:80]!r}")
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if missing := {"warc-type", "warc-record-id", "content-length"} - headers.keys():
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    if not rest.endswith(b"\r\n\r\n") or len(rest) - 4 != int(headers["content-length"]):
        raise ValueError(f"{headers['warc-record-id']}: {len(rest) - 4} bytes, not {headers['content-length']}")
    return headers, rest[:-4]


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(PAGE_ID)
    return int(number) if number else None


def page_of(record: bytes) -> dict:
    """The page that a record holds; its payload is checked against its digest."""
    headers, block = parse_record(record)
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    payload = None
    if headers["warc-type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{headers['warc-record-id']}: the payload does not match its digest")
    return {
        "page_id": _page_id(headers["warc-record-id"]),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "refers_to": _page_id(headers.get("warc-refers-to")),
        "payload_bytes": int(headers["x-payload-length"]) if payload is None else len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as ``.warc.zst`` files into a shared folder.

    Every task with rows writes one archive under a new name. The returned
    table, itself stored, lists the files of those attempts that succeeded, so
    a lost executor's half-written or repeated archives are never read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        first = next(rows, None)
        if first is None:
            return
        records = (warc_record(*row) for part in ([first], rows) for row in part)
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path)
        name = f"{uuid.uuid4().hex}.warc.zst"
        with files.open_output_stream(f"{path}/{name}") as out:
            write_frames(out, records)
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return stored(mark_revisits(pages).mapInArrow(write, "archive string"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the pages of the listed archives, each in one task, record by record."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "page_id": pa.int64(),
                "url": pa.string(),
                "record_type": pa.string(),
                "refers_to": pa.int64(),
                "payload_bytes": pa.int64(),
                "payload_digest": pa.string(),
                "payload": pa.binary(),
            }
        )
        for archive in (name for batch in batches for name in batch.column(0).to_pylist()):
            files, path = FileSystem.from_uri(archive)
            with files.open_input_stream(path) as source:
                pages, size = [], 0
                for record in read_frames(source):
                    pages.append(page_of(record))
                    size += len(record)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(pages, schema)
                        pages, size = [], 0
                if pages:
                    yield pa.RecordBatch.from_pylist(pages, schema)

    return archives.repartition(max(1, archives.count())).mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives under the session's shared folder and read them back.

    A null html counts as empty. Repeated rows are archived each time they
    occur. An empty table gives no archives and no rows.
    """
    return read_archives(write_archives(pages, new_work_dir(pages.sparkSession, "archives")))
