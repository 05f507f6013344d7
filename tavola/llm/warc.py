"""WARC archives of web pages, written and read by Spark.

Each record is a gzip member of its own. The reader needs no index: Spark cuts the
files into byte ranges, and a task looks for the gzip magic in its range, checks
each candidate by decoding it, and owns the records that start there. Both ways go
through Spark's text source, whose line separator can be any bytes, so archives may
lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
RECORD = "warc_type string, record_id string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"
FIELDS = [x.split()[0] for x in RECORD.split(", ")]
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def record(page_id: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One gzip member: the page as a response, or, with ``original``, a revisit of
    that page's response, which leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if original is None else http
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda x: f"%{ord(x[0]):02X}", url) if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if original is None else f"<urn:page:{original}>",
        "WARC-Profile": None if original is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_warc(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives under ``path``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest
    id is stored and the others become revisit records. Null html is an empty payload,
    a null url leaves the field out, and other columns are ignored.
    """
    plain = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("html"))
    digests = plain.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("n"))
    last = digests.where(F.col("n") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    rows = plain.withColumn("digest", F.sha1("html")).join(last.where("n > 1").select("digest", "original"), "digest", "left")
    rows = rows.select("page_id", "url", "html", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("original"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 64) for k in range(0, len(batch), 64)):
                made = [record(*(x.as_py() for x in row), date) for row in zip(*part.columns, strict=True)]
                # The separator that follows each row is the zero byte that a member
                # of under 16 MB ends with; a larger one gets an empty member behind it.
                made = [m if m[-1] == 0 else m + EMPTY_MEMBER for m in made]
                yield pa.RecordBatch.from_arrays([pa.array([m[:-1] for m in made], pa.binary())], ["value"])

    rows.mapInArrow(members, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def decoded(data: bytes) -> bytes | None:
    """The content of gzip members, or None if the last one isn't complete. Raises
    ``zlib.error`` if the bytes are no such thing."""
    out = []
    while data:
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        if not member.eof:
            return None
        data = member.unused_data
    return b"".join(out)


def parsed(data: bytes, with_payload: bool) -> tuple | None:
    """The fields of one record, or None if the data is not a WARC record."""
    head, _, block = data.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/"):
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[: int(fields.get("content-length", len(block)))]
    payload, length = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        length = int(stated[1]) if stated and fields.get("warc-type") == "revisit" else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields.get("warc-type") == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        fields.get("warc-type"), fields.get("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-refers-to"),
        length, digest, payload if with_payload else None,
    )


def assembled(pieces: Iterable[bytes]) -> Iterator[tuple[bytes | None, bytes | None]]:
    """Members from the pieces between gzip magics: (content, None), or (None, piece)
    for a piece that belongs to no member that starts and ends here.

    The magic may also stand inside compressed data, so a member that isn't complete
    takes the next piece too.
    """
    begun: list[bytes] = []
    for piece in pieces:
        for tried in ([*begun, piece], [piece]):
            try:
                content = decoded(b"".join(MAGIC + x for x in tried))
            except zlib.error:
                yield from ((None, x) for x in begun)
                begun = []
                continue
            begun = tried if content is None else []
            if content is not None:
                yield content, None
            break
        else:
            yield None, piece
    yield from ((None, x) for x in begun)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the gzip archives under ``path``.

    Returns type, id, target, ``refers_to``, the length and SHA-1 of the full payload
    and, unless ``payloads`` is false, the payload itself (null for revisits). Bytes
    that are no WARC record are skipped. File names must not end in ``.gz``, or
    Spark's text source would unpack the files as a whole before any task sees them.
    """
    pieces = (
        spark.read.option("encoding", "ISO-8859-1").option("lineSep", MAGIC.decode("latin-1")).text(path)
        .select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary").alias("piece"))
    )

    def rows(found: Iterable[tuple[bytes | None, bytes | None]]) -> tuple[list[tuple], list[bytes]]:
        records, rest = [], []
        for content, piece in found:
            if piece is not None:
                rest.append(piece)
            elif fields := parsed(content, payloads):
                records.append(fields)
        return records, rest

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A task may hold several ranges; a member never goes on into another range
        # here, since what is left of each range is put together afterwards.
        def flushed(place: tuple, own: list[bytes]) -> pd.DataFrame:
            records, rest = rows(assembled(own))
            out = pd.DataFrame([(*x, None, None, None, None) for x in records] + [(*[None] * len(FIELDS), *place, k, x) for k, x in enumerate(rest) if x], columns=[*FIELDS, "file", "start", "at", "piece"])
            return out

        place, own, number = None, [], 0
        for batch in batches:
            for file, start, piece in batch.itertuples(index=False, name=None):
                if (file, start) != place:
                    if own:
                        yield flushed(place, own)
                    place, own, number = (file, start), [], 0
                own.append(piece)
                number += len(piece)
                if number > 4 << 20 and _ends(own):
                    yield flushed(place, own)
                    own, number = [], 0
        if own:
            yield flushed(place, own)

    found = pieces.mapInPandas(read, f"{RECORD}, file string, start long, at int, piece binary")

    def join(pieces: pd.DataFrame) -> pd.DataFrame:
        records, _ = rows(assembled(pieces.sort_values(["start", "at"])["piece"]))
        return pd.DataFrame(records, columns=FIELDS)

    cut = found.where("piece is not null").groupBy("file").applyInPandas(join, RECORD)
    return found.where("piece is null").select(FIELDS).unionByName(cut)


def _ends(own: list[bytes]) -> bool:
    """Whether the last piece ends a member."""
    try:
        return decoded(MAGIC + own[-1]) is not None
    except zlib.error:
        return False
