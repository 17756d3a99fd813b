"""WARC archives: write web pages as records, and read archives back even when parts are damaged.

Records are written by Spark's text writer, so archives go to any storage Spark reaches and a lost task
leaves no half-written file.  Pages with equal content of some size are stored once; the others become
``revisit`` records that refer to it.

The reader checks each record (version line, headers, length, closing line breaks, payload digest).  When
a check fails it searches for the next version line or compressed member that is valid, goes on there, and
reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.columns import join_group_facts
from feedyard.session import fresh_dir
from feedyard.sources.tables import read_table

FOUND = (
    "archive string, position bigint, length bigint, problem string, record_id string, record_type string, "
    "refers_to string, target string, payload_bytes bigint, payload_digest string, payload binary"
)
VERSION = re.compile(rb"WARC/\d\.\d\r\n")
MEMBER = b"\x1f\x8b\x08"


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 1000,
    records_per_file: int = 2000,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC/1.1 record per row of ``pages`` to files in the new folder ``path``.

    Of pages with equal HTML of ``least_bytes`` or more, the one with the largest id becomes the
    ``response``; the others revisit it.  Null HTML counts as empty; line breaks in URLs are left out.
    ``records_per_file`` bounds a file, which the reader takes as one value.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html")).withColumns(
        {"bytes": F.octet_length("html").cast("bigint"), "digest": F.sha1("html")}
    )
    groups = (
        rows.where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("first"), F.count("*").alias("size"))
        .where("size > 1")
    )
    facts = fresh_dir(spark, "archive-copies")
    groups.write.parquet(facts)
    rows = join_group_facts(rows, spark.read.schema(groups.schema).parquet(facts), ["digest"], "size", "id")

    revisit = (F.col("bytes") >= least_bytes) & ~F.coalesce(F.col("first"), F.col("id")).eqNullSafe(F.col("id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("null")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit("\r\n\r\n")
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    header = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", name(F.col("id"))),
        header("WARC-Date", F.lit(date)),
        F.coalesce(header("WARC-Target-URI", F.translate("url", "\r\n", "")), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            revisit,
            F.concat(
                header("WARC-Refers-To", name(F.col("first"))),
                header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ),
        ).otherwise(""),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
        F.lit("\r\n"),
    )
    # The writer ends each value with the second of the two line breaks that close a record.
    writer = rows.select(record.alias("value")).write.option("lineSep", "\r\n")
    writer.option("maxRecordsPerFile", records_per_file).text(path)


class Damage(ValueError):
    """A failed check of a record."""


def _record(data: bytes, at: int, proof: bool = False) -> tuple[int, dict]:
    """Read the record at ``at``: the position after it, and its fields.  With ``proof`` its digest has to confirm the payload."""
    version = VERSION.match(data, at)
    if not version:
        raise Damage("no version line")
    end = data.find(b"\r\n\r\n", version.end())
    if end < 0:
        raise Damage("headers do not end")
    headers = {}
    for line in data[version.end() : end].split(b"\r\n"):
        key, colon, value = line.partition(b":")
        if not colon:
            raise Damage("a header without colon")
        headers[key.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    size = headers.get("content-length", "")
    if not size.isascii() or not size.isdigit():
        raise Damage("no valid length")
    start, stop = end + 4, end + 4 + int(size)
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise Damage("the record does not end where its length says")
    block = data[start:stop]
    payload, declared = block, None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        found = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        declared = int(found[1]) if found else None
    digest = headers.get("warc-payload-digest", "")
    kind = headers.get("warc-type")
    if proof:
        own = hashlib.sha1(payload).digest()
        if digest.lower() not in (f"sha1:{own.hex()}", f"sha1:{base64.b32encode(own).decode().lower()}"):
            raise Damage("no digest confirms the payload")
    if kind != "revisit":
        declared = len(payload)
        own = hashlib.sha1(payload).hexdigest()
        if digest.startswith("sha1:") and len(digest) == 45 and digest[5:].lower() != own:
            raise Damage("the payload does not match its digest")
        digest = f"sha1:{own}"
    return stop + 4, {
        "record_id": headers.get("warc-record-id"),
        "record_type": kind,
        "refers_to": headers.get("warc-refers-to"),
        "target": headers.get("warc-target-uri"),
        "payload_bytes": declared,
        "payload_digest": digest.removeprefix("sha1:") or None,
        "payload": payload,
    }


def _member(data: bytes, at: int) -> tuple[int, bytes, str]:
    """Unpack the compressed member at ``at``: the position after it, its content, and what ended it early, if anything did."""
    view, unpack = memoryview(data), zlib.decompressobj(wbits=31)
    try:
        content = unpack.decompress(view[at:])
        return len(data) - len(unpack.unused_data), content, "" if unpack.eof else "a compressed member without end"
    except zlib.error:
        pass
    # An error discards what its call unpacked: go up to it in steps, and from the last step on byte by byte.
    unpack, parts, step = zlib.decompressobj(wbits=31), [], 1 << 14
    while at < len(data):
        before = unpack.copy()
        try:
            parts.append(unpack.decompress(view[at : at + step]))
            at += step
        except zlib.error:
            if step == 1:
                break
            unpack, step = before, 1
    return at, b"".join(parts), "a damaged compressed member"


def _unpacked_records(content: bytes, proof: bool) -> tuple[list[dict], str]:
    """The valid records of a member's content, and the first check that failed there."""
    found, problem, at = [], "", 0
    while at < len(content):
        try:
            at, fields = _record(content, at, proof)
            found.append(fields)
        except Damage as damage:
            problem = problem or str(damage)
            start = VERSION.search(content, at + 1)
            at = start.start() if start else len(content)
    return found, problem


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive, and between them a row with ``problem`` for each gap.

    A record or gap has the ``position`` and ``length`` of its bytes in the archive; records and gaps that share
    a compressed member share its position.  Of a member that breaks off, the records before the break are
    read; if its bytes are damaged, only those that their digest confirms, as damage shows late.
    """
    at, gap, problem, rescued = 0, None, "", []

    def closed(end: int) -> Iterator[dict]:
        yield {"position": gap, "length": end - gap, "problem": problem}
        for start, fields in rescued:
            yield {"position": start, "length": end - start, **fields}

    while at < len(data):
        inner, plain_from = "", at + 1
        try:
            if data.startswith(MEMBER, at):
                after, content, broken = _member(data, at)
                found, inner = _unpacked_records(content, broken == "a damaged compressed member")
                if broken and found:
                    rescued += [(at, fields) for fields in found]
                    plain_from = after  # what was unpacked is not read again as plain records
                if broken or inner and not found:
                    raise Damage(broken or inner)
            else:
                after, fields = _record(data, at)
                found = [fields]
        except Damage as damage:
            if gap is None:
                gap, problem = at, str(damage)
            starts = [m.start() for m in [VERSION.search(data, plain_from)] if m]
            starts += [i for i in [data.find(MEMBER, at + 1)] if i >= 0]
            at = min(starts, default=len(data))
            continue
        if gap is not None:
            yield from closed(at)
            gap, rescued = None, []
        if inner:
            yield {"position": at, "length": after - at, "problem": inner}
        for fields in found:
            yield {"position": at, "length": after - at, **fields}
        at = after
    if gap is not None:
        yield from closed(len(data))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives under ``path``, compressed by record or plain.

    Records have a null ``problem``; for a gap, ``problem`` says which check failed first.  A revisit has the
    length and digest of the payload it refers to.  An archive is read as one value, so it has to be under
    2 GB.  ``payloads=False`` leaves the payloads out.
    """
    schema = spark.createDataFrame([], FOUND).schema
    names = schema.names

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    held += len(row.get("payload") or b"") if payloads else 0
                    if not payloads:
                        row["payload"] = None
                    rows.append({"archive": name.as_py(), **row})
                    if len(rows) >= 5000 or held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(parse, schema).select(*names)


def _page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    return (
        read_archives(spark, path, payloads=False)
        .where("problem is null")
        .select(
            _page_id(F.col("record_id")).alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            _page_id(F.col("refers_to")).alias("refers_to"),
        )
    )
