"""Write pages to WARC archives and read archives back in parallel.

An archive has no index, and the bytes that begin a record may also stand in a
page.  Readers therefore take byte ranges and note every place that looks like the
start of a record together with the place where the next record would begin.  The
first record starts at byte 0; following the successors from there, in jumps that
double, shows where each range is truly entered.  Only records on that chain are
read, so look-alikes inside payloads are passed over.

Archives of other programs can be read as well, in WARC 1.0 or 1.1 and with records
of any type.  Compressed archives are refused: unpack them first.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomet.llm.files import opened, written
from heliomet.session import materialize

MAGIC = b"WARC/1.1\r\n"
_START = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP = b"\x1f\x8b"
_OWN_ID = "urn:page:"
RANGE_BYTES = 16 * 2**20
_HEADER_BYTES = 4096
_RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string"


def _record(id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record; a revisit has the headers of the page but not its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    lines = [f"WARC-Type: {'revisit' if refers_to else 'response'}", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Record-ID: <urn:page:{'' if id is None else id}>", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return MAGIC + "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html",
                   min_bytes: int = 0) -> DataFrame:
    """Write one record per page below ``folder``; returns ``file`` and ``bytes`` of each archive.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest id is stored in full and the others refer to it; rows that repeat that
    id are stored in full too.  A null page counts as empty.
    """
    rows = pages.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{url}`").alias("url"),
                        F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    copies = rows.where(F.length("payload") >= min_bytes).groupBy("sha1").agg(F.max("id").alias("full"), F.count(F.lit(1)).alias("n"))
    copies = materialize(copies.where("n > 1 and full is not null").select("sha1", "full"), "page-copies")
    long_enough = F.length("payload") >= min_bytes
    rows = rows.join(copies, "sha1", "left").withColumn("refers_to", F.when(long_enough & ~F.col("id").eqNullSafe(F.col("full")), F.col("full")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        name, size = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc", 0
        with written(name) as out:
            for batch in itertools.chain([first], batches):
                for r in batch.to_pylist():
                    digest = base64.b32encode(bytes.fromhex(r["sha1"])).decode()
                    text = [None if r[c] is None else str(r[c]) for c in ("id", "url", "refers_to")]
                    size += out.write(_record(text[0], text[1], r["payload"], digest, text[2]))
        yield pa.record_batch([[name], [size]], ["file", "bytes"])

    return materialize(rows.select("id", "url", "payload", "sha1", "refers_to").mapInArrow(run, "file string, bytes long"), "archives")


def _header(file: pa.NativeFile, at: int) -> tuple[dict[str, str], int, int] | None:
    """The fields (names in lower case) of the record that may begin at ``at``, and where its block and the next record begin."""
    size = _HEADER_BYTES
    head = file.read_at(size, at)
    while _START.match(head) and b"\r\n\r\n" not in head and len(head) == size:
        size *= 4
        head = file.read_at(size, at)
    if at == 0 and head.startswith(_GZIP):
        raise ValueError("compressed archives can't be read in ranges; unpack them first")
    head, end, _ = head.partition(b"\r\n\r\n")
    if not _START.match(head + b"\r\n") or not end:
        return None
    parts = [line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]]
    fields = {name.strip().lower(): value.strip() for name, _, value in parts}
    if not re.fullmatch("[0-9]+", fields.get("content-length", "")):
        return None
    block = at + len(head) + 4
    return fields, block, block + int(fields["content-length"]) + 4


def _successors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every likely record of each range, where the chain from it leaves the range."""
    for row in itertools.chain.from_iterable(b.to_pylist() for b in batches):
        with opened(row["file"]) as file:
            data = file.read_at(row["end"] - row["begin"] + len(MAGIC) - 1, row["begin"])
            leaves: dict[int, int | None] = {}
            for match in reversed(list(_START.finditer(data))):
                at = row["begin"] + match.start()
                found = _header(file, at)
                if found:
                    leaves[at] = found[2] if found[2] >= row["end"] else leaves.get(found[2])
            kept = [(at, to) for at, to in leaves.items() if to is not None]
        yield pa.record_batch([pa.array([row["file"]] * len(kept), pa.string()), pa.array([k[0] for k in kept], pa.int64()),
                               pa.array([k[1] for k in kept], pa.int64())], ["file", "at", "to"])


def _entries(ranges: DataFrame, most: int) -> DataFrame:
    """``file, at``: the true record starts at which ranges are entered."""
    jumps = materialize(ranges.mapInArrow(_successors, "file string, at long, to long"), "record-successors")
    reached = ranges.where("begin = 0").select("file", F.lit(0).cast("long").alias("at"))
    for _ in range((most - 1).bit_length()):
        reached = reached.union(reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))).distinct()
        further = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("next"))
        jumps = jumps.join(further, ["file", "to"]).select("file", "at", F.col("next").alias("to"))
    return reached


def _id(field: str | None) -> str | None:
    """The id in a field; of pages written here, the page's own."""
    text = (field or "").strip("<>").removeprefix(_OWN_ID)
    return text or None


def _content(fields: dict[str, str], block: bytes) -> tuple[bytes | None, int | None, str | None]:
    """The payload of a record, its size and its digest; a revisit has no payload but may tell the other two."""
    http, body = b"", block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, body = block.partition(b"\r\n\r\n")
    kind, _, stated = fields.get("warc-payload-digest", "").partition(":")
    stated = stated if kind.lower() == "sha1" else None
    if fields.get("warc-type") == "revisit":
        size = re.search(rb"(?im)^content-length:\s*([0-9]+)", http)
        return None, size and int(size[1]), stated
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    # The digest of a transfer-encoded payload may be that of the decoded one.
    if stated and stated.upper() != digest and not re.search(rb"(?im)^transfer-encoding:", http):
        raise ValueError("the payload doesn't match its digest")
    return body, len(body), digest


def _records(payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _RECORD.split(", ")] + ["payload"] * payload
        kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
        for row in itertools.chain.from_iterable(b.to_pylist() for b in batches):
            with opened(row["file"]) as file:
                at, found = row["at"], []
                while at < row["end"]:
                    header = _header(file, at)
                    if header is None:
                        raise ValueError(f"{row['file']}: no record at byte {at}")
                    fields, block, following = header
                    try:
                        body, size, digest = _content(fields, file.read_at(following - 4 - block, block))
                    except ValueError as e:
                        raise ValueError(f"{row['file']}: the record at byte {at} is damaged: {e}") from e
                    found.append((_id(fields.get("warc-record-id")), fields.get("warc-type"), fields.get("warc-target-uri"),
                                  _id(fields.get("warc-refers-to")), size, digest) + ((body,) if payload else ()))
                    at = following
                    if len(found) == 1000 or at >= row["end"]:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)
                        found = []
    return run


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES, payload: bool = True) -> DataFrame:
    """All records of the archives (columns ``file, bytes``), one row each.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the whole
    payload, also where a record only refers to it; ``payload`` is null there.
    ``record_type`` is the record's own, such as ``warcinfo`` or ``request``; what a
    record doesn't tell is null.
    """
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("begin")
    ranges = archives.where("bytes > 0").select("file", "bytes", begins)
    ranges = ranges.select("file", "begin", F.least("bytes", F.col("begin") + range_bytes).alias("end"))
    n, most = archives.agg(F.sum(F.ceil(F.col("bytes") / range_bytes)), F.max(F.ceil(F.col("bytes") / range_bytes))).first()
    ranges = materialize(ranges.repartition(n or 1), "archive-ranges")
    # Each range is entered once at most, so this joins one row with one.
    entries = _entries(ranges, most or 1).withColumn("begin", F.col("at") - F.col("at") % range_bytes)
    entered = ranges.join(entries, ["file", "begin"]).select("file", "at", "end")
    return entered.repartition(n or 1).mapInArrow(_records(payload), _RECORD + ", payload binary" * payload)
