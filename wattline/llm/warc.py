"""Web archives: write pages as WARC records, read archives of any origin, and assemble the records of one capture.

Spark's text writer lays the records down, with the two line ends that close a record as its separator, so archives go
to any store Spark can write and only complete files are ever seen. The reader goes by each record's stated length.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.batches import BATCH_BYTES, bound_batches
from wattline.llm.stored import stored

#: Payloads below this many bytes are stored again rather than referred to.
REVISIT_BYTES = 1000

#: Captures that one archive file holds at most, so that a reader's task stays small.
CAPTURES_PER_FILE = 1000

RECORD = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string, "
    "payload_digest string, http_status string, fields map<string, string>, payload binary"
)


def header(record_type: Column, record_id: Column, block: Column, content_type: str, **more: Column) -> Column:
    """One record without its closing line ends; headers whose value is null are left out."""
    named = {"WARC-Type": record_type, "WARC-Record-ID": F.concat(F.lit("<"), record_id, F.lit(">"))} | {
        name.replace("_", "-"): value for name, value in more.items()
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named.items()]
    return F.concat(
        F.lit("WARC/1.1\r\n"), F.concat_ws("\r\n", *lines), F.lit(f"\r\nContent-Type: {content_type}\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block,
    )


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z", revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write each page (page_id, url, html) as a request, a response or revisit, and a metadata record, gzipped.

    Of pages with equal payloads of at least `revisit_bytes` bytes, the one with the largest page_id is stored; the others
    refer to it. A null html is an empty payload. Line ends in a url are dropped, since they would end its header.
    """
    page = pages.select(
        "page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    large = F.octet_length("html") >= revisit_bytes
    repeated = (
        page.where(large).groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
        .where("original > least").select("digest", "original")
    )
    # Its size is known once it is written: Spark sends it to the pages, or splits the pages of a digest that very many share.
    page = page.join(stored(repeated, "repeated-payloads"), "digest", "left")
    revisit = large & (F.col("original") != F.col("page_id"))
    name = lambda kind, page_id="page_id": F.concat(F.lit("urn:capture:"), F.col(page_id).cast("string"), F.lit(f":{kind}"))
    angled = lambda column: F.concat(F.lit("<"), column, F.lit(">"))
    status = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ")
    http = F.concat(status, F.octet_length("html").cast("string"), F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    shared = {"WARC_Date": F.lit(date), "WARC_Target_URI": F.col("url")}
    request = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))
    fields = F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\npayload-bytes: "), F.octet_length("html").cast("string"))
    records = F.array(
        header(F.lit("request"), name("request"), request, "application/http;msgtype=request",
               WARC_Concurrent_To=angled(name("response")), **shared),
        header(F.when(revisit, "revisit").otherwise("response"), name("response"), http, "application/http;msgtype=response",
               WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
               WARC_Refers_To=F.when(revisit, angled(name("response", "original"))), **shared),
        header(F.lit("metadata"), name("metadata"), fields, "application/warc-fields",
               WARC_Concurrent_To=angled(name("response")), **shared),
    )
    writer = page.select(F.explode(records)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", 3 * CAPTURES_PER_FILE).text(path)


def headers_of(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if b":" in line)
    return {name.strip().lower().decode("utf-8", "replace"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def blocks_of(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive file, plain or gzipped as a whole or record by record.

    Only one record at a time is unpacked. What follows a broken or unfinished record is left out.
    """
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                lines = []
                while (line := stream.readline()).strip():
                    lines.append(line)
                named = headers_of(b"".join(lines))
                length = named.get("content-length", "")
                block = stream.read(int(length)) if length.isdecimal() else b""
                if not length.isdecimal() or len(block) < int(length):
                    return
                yield named, block
    except (EOFError, OSError, zlib.error):
        return


def records_of(content: bytes) -> Iterator[tuple]:
    """The records of one archive file as rows."""
    for named, block in blocks_of(content):
        status, fields, payload = None, {}, block
        if named.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            first, _, rest = head.partition(b"\r\n")
            status, fields = first.decode("utf-8", "replace"), headers_of(rest)
        elif named.get("content-type", "").startswith("application/warc-fields"):
            fields, payload = headers_of(block), b""
        bare = lambda key: named[key].strip("<>") if key in named else None
        yield (
            named.get("warc-type"), bare("warc-record-id"), bare("warc-concurrent-to"), bare("warc-refers-to"), named.get("warc-target-uri"),
            named.get("warc-date"), named.get("warc-payload-digest"), status, list(fields.items()), payload,
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archive files under a path."""
    types = {
        "record_type": pa.string(), "record_id": pa.string(), "concurrent_to": pa.string(), "refers_to": pa.string(), "target_uri": pa.string(),
        "date": pa.string(), "payload_digest": pa.string(), "http_status": pa.string(), "fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary(),
    }

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types.values())], names=list(types))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                rows, size = [], 0
                for row in records_of(file.as_py()):
                    rows.append(row)
                    size += len(row[-1])
                    if size >= BATCH_BYTES or len(rows) == 500:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    bound_batches(spark)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id and the structs request, response and metadata, null where there is no such record.

    Records belong to the one that they name as concurrent, else to themselves; a response and a revisit both are responses.
    Of records that are repeated, one is taken. Works on any columns, so leave out payloads that are not needed.
    """
    role = F.when(F.col("record_type").isin("response", "revisit"), "response").otherwise(F.col("record_type"))
    record = F.struct(*records.columns)
    of = lambda kind: F.max_by(F.when(role == kind, record), F.when(role == kind, F.col("record_id"))).alias(kind)
    found = records.where(role.isin("request", "response", "metadata"))
    return found.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(of("request"), of("response"), of("metadata"))
