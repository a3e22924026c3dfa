"""Convert legacy ARC web archives to WARC, storing each repeated payload once.

An ARC file opens with a version block that says how its header lines are laid out; every later record is such a
line, then as many bytes as the line declares. The conversion gives each capture what WARC asks for and ARC lacks: a
record identifier, an ISO timestamp, a record type and a payload digest. Of captures with an equal payload the
earliest is kept whole; the others become revisit records that refer to it and hold their HTTP headers only.
What can't be read as a record is set aside as a capture of type ``unreadable`` and is not written.

Spark writes the WARC files itself: a record is one value of the text writer, and the two line breaks that end a
WARC record are its separator. Each file is one gzip member; files with a member per record are read as well.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.tables import look_up, stored
from feedframe.workspace import new_folder

#: Fields of a header line by ARC version. Only the URL may hold spaces.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "type", "length"],
    b"2": ["url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"],
}
#: A header line: URL, address, date and type, then in version 2 more fields, and the length.
HEADER_LINE = re.compile(rb"\S.* \S+ \d{4,17} \S+(?: \S+ \S+ \S+ \S+ \S+)? \d+\r?\n")
#: A payload that more than this share of all captures hold is looked up by a broadcast, so there are at most so many.
COMMON_SHARE = 1 / 1000
#: Payloads below this size are stored whole every time.
MIN_SHARED_BYTES = 100
#: Records per WARC file. Readers take a file at a time.
RECORDS_PER_FILE = 5000
#: Python hands rows to Spark in pieces of about this size.
BATCH_BYTES = 4 * 2**20
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

CAPTURE = pa.schema([("record_id", pa.string()), ("captured_at", pa.string()), ("uri", pa.string()), ("ip", pa.string()), ("record_type", pa.string()),
                     ("content_type", pa.string()), ("head", pa.binary()), ("payload", pa.binary()), ("payload_digest", pa.string())])
CAPTURE_DDL = ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'string'}" for f in CAPTURE)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with the empty line that ends them, and the payload; all payload if there are no headers."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [i + len(x) for x in (b"\r\n\r\n", b"\n\n") if (i := block.find(x)) >= 0]
    return (block[: min(ends)], block[min(ends) :]) if ends else (block, b"")


def parse_arc(path: str, content: bytes) -> Iterator[tuple]:
    """The records of an ARC file in the order of CAPTURE; its version block becomes a warcinfo record.

    Bytes up to the next header line are one ``unreadable`` record. A last record that is cut short keeps what is there.
    """
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(content):
        if content[at : at + 1] in b"\r\n":  # records are set apart by a line break
            at += 1
            continue
        record_id = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}"
        header = HEADER_LINE.match(content, at)
        if not header or content.startswith(b"filedesc:", at) and content[header.end() : header.end() + 1] not in ARC_FIELDS:
            following = re.compile(rb"(?<=\n)" + HEADER_LINE.pattern).search(content, at + 1)
            rest = content[at : following.start() if following else len(content)]
            yield record_id, None, None, None, "unreadable", None, b"", rest, hashlib.sha256(rest).hexdigest()
            at += len(rest)
            continue
        end = header.end() - 1
        line = content[at:end].rstrip(b"\r")
        is_info = line.startswith(b"filedesc:")
        start = end + 1
        if is_info:  # the block's first line starts with the version, which its own header line follows already
            fields = ARC_FIELDS[content[start : start + 1]]
        values = dict(zip(fields, line.rsplit(b" ", len(fields) - 1), strict=False))
        block = content[start : start + int(values["length"])]
        url, ip, kind, date = (values[name].decode("utf-8", "replace") for name in ("url", "ip", "type", "date"))
        date = date.ljust(14, "0")
        head, payload = split_http(block)
        yield (
            record_id,
            f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
            url, ip,
            "warcinfo" if is_info else "response" if head else "resource",
            "application/http; msgtype=response" if head else kind,
            head, payload, hashlib.sha256(payload).hexdigest(),
        )
        at = start + len(block)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, cut by the declared lengths."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = re.sub(r"\r\n[ \t]+", " ", content[at:end].decode("utf-8", "replace")).split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        at = end + 4 + int(headers["content-length"]) + 4
        yield headers, content[end + 4 : at - 4]


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` as record batches of about BATCH_BYTES."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, bytes))
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def read_arcs(archives: DataFrame) -> DataFrame:
    """Captures of ARC files given as (path, content), as Spark's ``binaryFile`` source reads them."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ((str(p), c.as_py()) for b in batches for p, c in zip(b.column(0), b.column(1), strict=True))
        return in_batches((record for path, content in files for record in parse_arc(path, content)), CAPTURE)

    return archives.select("path", "content").mapInArrow(parse, CAPTURE_DDL)


def mark_revisits(captures: DataFrame, min_bytes: int = MIN_SHARED_BYTES, order: Column | None = None) -> DataFrame:
    """Add ``refers_to``: the record that holds the payload, for all but the earliest capture of a payload.

    ``order`` ranks captures, by default by time; ties go to the smallest record identifier. Payloads below ``min_bytes``
    are never shared. An empty table gives an empty result.
    """
    rank = F.struct((F.col("captured_at") if order is None else order).alias("rank"), "record_id")
    shared = (F.col("record_type") == "response") & (F.octet_length("payload") >= min_bytes)
    slim = stored(captures.where(shared).select("record_id", F.col("payload_digest").alias("shared_digest"), rank.alias("ranked")), "payloads")
    firsts = slim.groupBy("shared_digest").agg(F.min("ranked").alias("first"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1").select("shared_digest", F.col("first.record_id").alias("first_id"), "n")
    later = look_up(slim, firsts, "shared_digest", F.col("n") > slim.count() * COMMON_SHARE)
    later = later.where("record_id <> first_id").select("record_id", F.col("first_id").alias("refers_to"))
    return captures.join(later, "record_id", "left")


def write_warcs(captures: DataFrame, folder: str) -> None:
    """Write captures with ``refers_to`` as gzip-compressed WARC files to a new folder, without unreadable ones."""
    captures = captures.where("record_type <> 'unreadable'")
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    headers = F.concat(
        F.lit("WARC/1.0\r\n"),
        header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.col("record_type"))),
        header("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        header("WARC-Date", F.col("captured_at")),
        header("WARC-Target-URI", F.when(F.col("record_type") != "warcinfo", F.col("uri"))),
        header("WARC-IP-Address", F.when(F.col("record_type") != "warcinfo", F.col("ip"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        header("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        header("WARC-Profile", F.when(revisit, F.lit(REVISIT))),
        header("Content-Type", F.col("content_type")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    records = captures.select(F.concat(headers.cast("binary"), block).cast("string").alias("value"))
    records.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder, compression="gzip", lineSep="\r\n\r\n")


_STORED = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
                     ("uri", pa.string()), ("captured_at", pa.string()), ("head", pa.binary()), ("payload", pa.binary())])


def read_warcs(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the WARC files in ``folder``, compressed or not; a revisit has no payload of its own."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (gzip.decompress(c) if c[:2] == b"\x1f\x8b" else c for b in batches for c in b.column(0).to_pylist())
        records = (record for content in files for record in parse_warc(content))
        plain = lambda h, name: h[name].strip("<>") if name in h else None
        rows = (
            (h["warc-type"], plain(h, "warc-record-id"), plain(h, "warc-refers-to"), h.get("warc-payload-digest", "").removeprefix("sha256:") or None, h.get("warc-target-uri"), h["warc-date"], *split_http(block))
            for h, block in records
        )
        return in_batches(rows, _STORED)

    ddl = ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'string'}" for f in _STORED)
    files = spark.read.format("binaryFile").load(folder)
    return files.select("content").mapInArrow(parse, ddl)


#: The HTTP header by which a page's row is told from its record.
PAGE_HEADER = "X-Page-Id"


def archive_report(arcs: DataFrame) -> DataFrame:
    """Pages of ARC files converted to WARC and read back: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Each page's HTTP headers name its ``X-Page-Id``, a 64-bit number or nothing. Of pages with equal payloads the smallest
    ``page_id`` holds the payload, a page without one the last; ``refers_to`` is the page_id that a revisit refers to.
    """
    spark, folder = arcs.sparkSession, new_folder(arcs.sparkSession, "warcs")
    page_id = F.regexp_extract(F.col("head").cast("string"), rf"{PAGE_HEADER}: (-?\d*)", 1).try_cast("long")
    order = F.struct(page_id.isNull(), page_id)
    write_warcs(mark_revisits(read_arcs(arcs), order=order), folder)
    records = read_warcs(spark, folder).where("record_type <> 'warcinfo'").select(
        page_id.alias("page_id"), F.octet_length("payload").cast("long").alias("own_bytes"), "payload_digest", "record_type", "record_id", "refers_to",
    )
    records = stored(records, "archived-pages")
    copies = records.groupBy("refers_to").agg(F.count("*").alias("n")).where("refers_to IS NOT NULL")
    held = records.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("of"), F.col("own_bytes").alias("full_bytes")).join(copies, "refers_to")
    rows = look_up(records, held, "refers_to", F.col("n") > records.count() * COMMON_SHARE)
    return rows.select("page_id", F.coalesce("full_bytes", "own_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("of").alias("refers_to"))
