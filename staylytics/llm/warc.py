"""Web archives: writing pages as WARC records and salvaging records from damaged files.

``write_archives`` writes one gzip member per record through Spark's own file
sink, so archives appear on any file system Spark can reach and a retried task
leaves no half-written file.  Of pages with equal payloads one is stored and the
others refer to it.

``salvage`` reads archives, compressed or plain, whatever their state.  Each
record must pass its checks: a whole member, a version line, a length that fits
and matching digests, as far as their algorithm and spelling are known.  After a failed check the reader searches for the next
valid member or version line and goes on there; the bytes passed over are
reported as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.workspace import checkpoint_root

REVISIT_FROM = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Spark reads archives whole, up to 2 GB; at this number pages may take 200 KB each, packed.
RECORDS_PER_ARCHIVE = 10_000
CHUNK = 1 << 16
_VERSION = re.compile(rb"WARC/\d\.\d\r?\n")
_START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r?\n")
_ALGORITHMS = frozenset(["md5", "sha1", "sha256", "sha512"])


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _agrees(stated: str | None, data: bytes) -> bool:
    """Whether data has a stated digest, in base 32 or hexadecimal; one of another kind can't be checked and is trusted."""
    name, _, value = (stated or "").partition(":")
    name, value = name.strip().lower().replace("-", ""), value.strip().rstrip("=")
    if name not in _ALGORITHMS:
        return True
    digest = hashlib.new(name, data).digest()
    hexed, coded = digest.hex(), base64.b32encode(digest).decode().rstrip("=")
    return value.lower() == hexed or value.upper() == coded or len(value) not in (len(hexed), len(coded))


def _sha1_hex(stated: str) -> str | None:
    """A stated SHA-1 digest as hexadecimal digits."""
    found = re.fullmatch(r"sha-?1:\s*(?:([0-9a-f]{40})|([a-z2-7]{32}))", stated.strip(), re.IGNORECASE)
    if not found:
        return None
    return found[1].lower() if found[1] else base64.b32decode(found[2].upper()).hex()


def _member(data: bytes) -> bytes:
    """A gzip member that ends in a zero byte."""
    packer = zlib.compressobj(4, wbits=31)
    packed = packer.compress(data) + packer.flush()
    if packed[-1]:  # the last byte is that of the length, set from 16 MB on; an empty member adds nothing
        packer = zlib.compressobj(wbits=31)
        packed += packer.compress(b"") + packer.flush()
    return packed


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record of a page, or a revisit record if it refers to another page."""
    revisit = refers_to is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, revisit_from: int = REVISIT_FROM) -> None:
    """Write one record per row of (page_id, url, html) below a new folder.

    Of pages with equal payloads of at least ``revisit_from`` bytes the one with
    the largest id is stored whole and the others revisit it.  A null page is an
    empty payload.  Rows without an id can refer to a page but not be referred
    to; a repeated row is stored each time.  An archive holds
    ``RECORDS_PER_ARCHIVE`` records at most."""
    checkpoint_root(pages.sparkSession)
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("payload", F.when(F.octet_length("html") >= revisit_from, F.sha1("html")))
    stored = (
        rows.where("payload IS NOT NULL").groupBy("payload")
        .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").select("payload", "stored").checkpoint()
    )
    # Small payloads join under a key of their own, so that they don't meet in one task.
    own = F.concat(F.lit("page "), F.col("page_id").cast("string"))
    slim = rows.select("page_id", "url", "html", F.coalesce("payload", own).alias("payload"))
    referred = slim.join(stored, "payload", "left").select(
        "page_id", "url", "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, targets = (frame[c].astype("Int64").astype(object).where(frame[c].notna(), None) for c in ("page_id", "refers_to"))
            packed = [_member(record(i, url, text.encode("utf-8", "replace"), target, date))
                      for i, url, text, target in zip(ids, frame["url"], frame["html"], targets)]
            # The sink ends every row with the zero byte that ends its member.
            yield pd.DataFrame({"member": [m[:-1] for m in packed]})

    referred.mapInPandas(members, "member binary").select(F.col("member").cast("string").alias("value")).write.option(
        "lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)


@dataclass
class Found:
    """A record, or a gap when ``record_type`` is None."""

    offset: int
    length: int
    record_type: str | None = None
    record_id: str | None = None
    uri: str | None = None
    refers_to: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None


def _inflate(data: bytes, at: int) -> tuple[bytes, int] | None:
    """Contents and end of the gzip member at an offset, or None if it is damaged."""
    unpacker, out, view = zlib.decompressobj(wbits=31), [], memoryview(data)
    try:
        while not unpacker.eof and at < len(data):
            out.append(unpacker.decompress(view[at : at + CHUNK]))
            at += CHUNK
    except zlib.error:
        return None
    return (b"".join(out), min(at, len(data)) - len(unpacker.unused_data)) if unpacker.eof else None


def _parse(data: bytes, at: int) -> tuple[Found, int] | None:
    """The plain record at an offset and its end, or None if it fails a check."""
    version = _VERSION.match(data, at)
    close = data.find(b"\r\n\r\n", at)
    if not version or close < 0:
        return None
    lines = data[version.end() : close].decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    start, size = close + 4, fields.get("content-length", "")
    if not size.isdigit() or data[start + int(size) : start + int(size) + 4] != b"\r\n\r\n":
        return None
    block = data[start : start + int(size)]
    if not _agrees(fields.get("warc-block-digest"), block):
        return None
    http, split, payload = block.partition(b"\r\n\r\n") if "http" in fields.get("content-type", "") else (b"", b"", block)
    if fields.get("warc-type") == "revisit":
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        hexed, count, payload = _sha1_hex(fields.get("warc-payload-digest", "")), int(stated[1]) if stated else None, None
    elif _agrees(fields.get("warc-payload-digest"), payload):
        hexed, count = hashlib.sha1(payload).hexdigest(), len(payload)
    else:
        return None
    found = Found(at, 0, fields.get("warc-type", "unknown"), fields.get("warc-record-id"), fields.get("warc-target-uri"),
                  fields.get("warc-refers-to"), hexed, count, payload)
    return found, start + int(size) + 4


def _records_at(data: bytes, at: int, packed: bool) -> tuple[list[Found], int] | None:
    """What the member or plain record at an offset holds, and its end; None if there is no sound record."""
    if not packed or data[at : at + 2] != b"\x1f\x8b":
        parsed = _parse(data, at)
        return parsed and ([parsed[0]], parsed[1])
    whole = _inflate(data, at)
    inside = list(salvage_bytes(whole[0], packed=False)) if whole else []
    return (inside, whole[1]) if whole and (not whole[0] or any(f.record_type for f in inside)) else None


def salvage_bytes(data: bytes, packed: bool = True) -> Iterator[Found]:
    """All records of an archive that pass their checks, and the gaps between them, in order.

    Records that share a gzip member, and gaps within one, have the member's
    place.  Unless ``packed``, only plain records are looked for."""
    start = _START if packed else _VERSION
    at, lost = 0, None
    while at < len(data):
        if found := _records_at(data, at, packed):
            records, end = found
            if records and lost is not None:  # an empty member ends no gap
                yield Found(lost, at - lost)
                lost = None
            for entry in records:
                entry.offset, entry.length = at, end - at
                yield entry
            at = end
        else:
            lost = at if lost is None else lost
            following = start.search(data, at + 1)
            at = following.start() if following else len(data)
    if lost is not None:
        yield Found(lost, len(data) - lost)


def salvage(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """Records and quarantined gaps of all archives in a folder.

    One row per record: archive, offset, length (bytes in the archive),
    record_type, record_id, uri, refers_to, payload_digest (hex SHA-1),
    payload_bytes and, if asked for, payload.  A row whose record_type is null is
    a gap.  An empty archive has no rows.  A task holds one archive at a time."""
    names = ["record_type", "record_id", "uri", "refers_to", "payload_digest", "payload_bytes"] + ["payload"] * with_payload
    shape = ("archive string, offset long, length long, record_type string, record_id string, uri string, "
             "refers_to string, payload_digest string, payload_bytes long" + ", payload binary" * with_payload)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, content in zip(frame["path"], frame["content"]):
                rows = [(path, f.offset, f.length, *(getattr(f, n) for n in names)) for f in salvage_bytes(content)]
                table = pd.DataFrame(rows, columns=["archive", "offset", "length", *names])
                yield table.astype({"payload_bytes": "Int64"})

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(read, shape)
