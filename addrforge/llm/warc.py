"""Web archives: writing pages as WARC records, and reading whole captures back.

Each capture is three records: the request, the response (or a revisit, where an equal payload is
stored elsewhere) and metadata. Request and metadata name the response they are concurrent to."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from addrforge.llm.storage import saved, shared_path
from addrforge.tables import read_table

#: Payloads of fewer bytes are always stored in full.
LEAST_REVISIT_BYTES = 1000
#: Captures in one archive file at most.
FILE_CAPTURES = 5_000
LINE = "\r\n"
#: What follows every record.
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(kind: str) -> Column:
    """The name of one record of the capture in this row."""
    h = F.md5(F.concat_ws("/", F.lit(kind), "capture"))
    return F.concat(F.lit("<urn:uuid:"), *(part for a, b in ((1, 8), (9, 4), (13, 4), (17, 4)) for part in (F.substring(h, a, b), F.lit("-"))),
                    F.substring(h, 21, 12), F.lit(">"))


def _record(kind: str, headers: dict[str, Column], block: Column) -> Column:
    """A WARC record without its end; headers that are null are left out."""
    lines = F.concat_ws("", *(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)) for name, value in headers.items()))
    return F.concat(F.lit(f"WARC/1.1{LINE}WARC-Type: {kind}{LINE}"), lines, F.lit("Content-Length: "),
                    F.octet_length(block).cast("string"), F.lit(LINE * 2), block)


def write_archives(pages: DataFrame, folder: str, captured_at: str = "2026-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files into ``folder``.

    The payload is the html in UTF-8 (null: empty). Of payloads of ``LEAST_REVISIT_BYTES`` or more
    that are equal, the one with the largest ``page_id`` is a response; the others are revisits, which
    name its payload by digest. Only ids and digests are compared, and only ids of revisits joined back,
    so pages are not shuffled while these are few. Line breaks in a url are escaped; a null url or id has
    no header. Every row is a capture of its own: rows that repeat the largest id, and rows without one,
    are responses."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    large = saved(pages.filter(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select("page_id", "digest"), "digests")
    first = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = saved(large.join(first, "digest").filter("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    rows = pages.join(revisits, ["page_id", "digest"], "left").withColumn("capture", F.uuid())

    page, digest, own = F.col("page_id"), F.col("digest"), _record_id("response")
    uri, date = F.col("url"), F.lit(captured_at)
    request = _record("request", {
        "WARC-Record-ID": _record_id("request"), "WARC-Date": date, "WARC-Target-URI": uri,
        "WARC-Concurrent-To": own, "Content-Type": F.lit("application/http; msgtype=request")},
        F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{LINE * 2}")))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                      F.octet_length("payload").cast("string"), F.lit(LINE * 2))
    common = {"WARC-Record-ID": own, "WARC-Date": date, "WARC-Target-URI": uri,
              "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest), "Content-Type": F.lit("application/http; msgtype=response")}
    response = F.when(F.col("refers_to").isNull(), _record("response", common, F.concat(answer, "payload"))).otherwise(
        _record("revisit", common | {"WARC-Profile": F.lit(REVISIT_PROFILE)}, answer))
    metadata = _record("metadata", {
        "WARC-Record-ID": _record_id("metadata"), "WARC-Date": date, "WARC-Target-URI": uri,
        "WARC-Concurrent-To": own, "Content-Type": F.lit("application/warc-fields")},
        F.concat_ws("", F.concat(F.lit("page-id: "), page.cast("string"), F.lit(LINE)), F.lit(f"charset: utf-8{LINE}")))
    (rows.select(F.concat_ws(RECORD_END, request, response, metadata).alias("value"))
     .write.options(lineSep=RECORD_END, compression="gzip", maxRecordsPerFile=FILE_CAPTURES).text(folder))


def records(data: io.BufferedIOBase) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """Type, headers (names in lower case) and block of each record of an unpacked archive. Blank
    lines between records are skipped; a record that is cut off ends with the data."""
    while line := data.readline():
        if not line.strip():
            continue
        headers: dict[str, str] = {}
        while (line := data.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers.get("warc-type", ""), headers, data.read(int(headers.get("content-length", 0)))


RECORD_SCHEMA = ("record_id string, type string, concurrent_to string, refers_to string, payload_digest string, uri string, date string, "
                 "http_head string, payload binary, payload_bytes long, payload_sha1 string, fields map<string,string>")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in ``folder``, gzipped or not, one row each. HTTP messages are
    cut into head and payload; ``payload_bytes`` and ``payload_sha1`` come from the payload read. ``fields`` holds
    those of a metadata record."""
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    types = [pa.string()] * 8 + [pa.binary(), pa.int64(), pa.string(), pa.map_(pa.string(), pa.string())]

    def table(rows):
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def batches(parts):
        for part in parts:
            for content in part.column(0):
                packed = content.as_py()
                data = gzip.open(io.BytesIO(packed)) if packed[:2] == b"\x1f\x8b" else io.BytesIO(packed)
                rows, held = [], 0
                for kind, headers, block in records(io.BufferedReader(data)):
                    head, _, payload = block.partition(b"\r\n\r\n") if kind in ("request", "response", "revisit") else (b"", b"", b"")
                    fields = [tuple(x.strip() for x in line.split(":", 1)) for line in block.decode("utf-8", "replace").splitlines()
                              if ":" in line] if kind == "metadata" else []
                    rows.append((headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
                                 headers.get("warc-payload-digest"),
                                 headers.get("warc-target-uri"), headers.get("warc-date"), head.decode("utf-8", "replace"), payload,
                                 len(payload), hashlib.sha1(payload).hexdigest(), fields))
                    held += len(block)
                    if held > 8 << 20 or len(rows) >= 4096:
                        yield table(rows)
                        rows, held = [], 0
                yield table(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("content")
    return files.mapInArrow(batches, RECORD_SCHEMA)


def assemble_captures(records: DataFrame, payloads: bool = True) -> DataFrame:
    """One nested row per capture: ``capture_id`` (of its response or revisit), ``request``,
    ``response`` and ``metadata``, brought together through the id that request and metadata are
    concurrent to. ``payload_bytes`` and ``payload_sha1`` are those of the full payload: a revisit
    takes them from the response that it names by record id or payload digest; ``refers_to`` is that one's
    metadata (of several with that payload, the one with the largest page id).

    A capture without request or metadata has null there; requests and metadata without a capture
    are left out. Records that repeat an id count once. Without ``payloads`` none is moved."""
    shown = ["uri", "date", "http_head"] + ["payload"] * payloads
    part = lambda names, *kinds: F.any_value(F.when(F.col("type").isin(*kinds), F.struct(*names)), True)
    captures = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        part(["uri", "date", "http_head"], "request").alias("request"),
        part(["type", *shown, "refers_to", "payload_digest", "payload_bytes", "payload_sha1"], "response", "revisit").alias("response"),
        part(["fields"], "metadata").alias("m")).filter("response is not null")
    responses, revisits = (captures.filter(F.col("response.type") == kind) for kind in ("response", "revisit"))
    names = F.array("capture_id", F.concat(F.lit("sha1:"), "response.payload_sha1"))
    page = F.coalesce(F.col("m.fields")["page-id"].try_cast("long"), F.lit(-(1 << 63)))
    full = responses.select(F.explode(names).alias("stored"), page.alias("page"), F.struct(
        "response.payload_bytes", "response.payload_sha1", F.col("m.fields").alias("refers_to")).alias("full")).groupBy("stored").agg(
        F.max_by("full", "page").alias("full")).select("stored", "full.*")
    same = ["capture_id", "request", "response", F.col("m.fields").alias("metadata"), "payload_bytes", "payload_sha1"]
    # only revisits look for another record: responses would all meet at the key null
    return responses.withColumns({name: F.col(f"response.{name}") for name in ("payload_bytes", "payload_sha1")}).select(
        *same, F.lit(None).cast("map<string,string>").alias("refers_to")).unionAll(
        revisits.join(full, F.coalesce("response.refers_to", "response.payload_digest") == F.col("stored"), "left").select(*same, "refers_to"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``pages`` to web archives, read the captures back and list how each is stored."""
    folder = shared_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    captures = assemble_captures(saved(read_records(spark, folder).drop("payload"), "records"), payloads=False)
    return captures.select(F.col("metadata")["page-id"].cast("long").alias("page_id"), "payload_bytes",
                           F.col("payload_sha1").alias("payload_digest"), F.col("response.type").alias("record_type"),
                           F.col("refers_to")["page-id"].cast("long").alias("refers_to"))
