"""Write crawled pages as WARC 1.1 archives and read archives back as one row per capture.

A capture is a request, a response (or a revisit of an equal, earlier payload) and a
metadata record. The last two kinds of link are record ids: concurrent-to ties the
records of a capture together, refers-to ties a revisit to the response with its payload.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import work_path

MIN_REVISIT_BYTES = 100
PAGES_PER_FILE = 5000
END = "\r\n"
RECORD = ("record_id string, record_type string, concurrent_to string, refers_to string, uri string, "
          "payload_bytes long, payload_digest string, fields map<string,string>, payload string")


def record_id(role: str, *parts: Column) -> Column:
    """Stable record id from a capture's identity."""
    text = F.concat_ws("\x1f", F.lit(role), *[F.coalesce(p.cast("string"), F.lit("\x00")) for p in parts])
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(text), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record up to the end of its block; the two closing line ends follow as the separator."""
    parts: list[Column] = [F.lit(f"WARC/1.1{END}")]
    for name, value in [*headers, ("Content-Length", F.octet_length(block).cast("string"))]:
        parts.append(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit("")))
    return F.concat(*parts, F.lit(END), block)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "2000-01-01T00:00:00Z") -> None:
    """Write each page as a request, a response or revisit, and a metadata record.

    Of pages with equal payloads of at least 100 bytes, that with the smallest key is the
    response and the others revisit it. A null payload is empty. Rows that are equal in key,
    URL and payload are the same capture. ``date`` is the capture time.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    originals = (
        rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.min(F.struct("key", "url")).alias("original"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "original"))
    rows = rows.join(originals, "digest", "left")
    identity = [F.col("key"), F.col("url"), F.col("digest")]
    response = record_id("response", *identity)
    revisit = F.col("original").isNotNull() & ~F.struct("key", "url").eqNullSafe(F.col("original"))
    uri = F.regexp_replace(F.col("url"), r"[\x00-\x20\x7f]", "%20")
    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", uri)]
    host, target = F.regexp_extract(uri, "://([^/?#]*)", 1), F.regexp_extract(uri, "://[^/?#]*([^#]*)", 1)
    request_text = F.concat(F.lit("GET "), F.when(F.coalesce(target, F.lit("")) == "", "/").otherwise(target),
                            F.lit(f" HTTP/1.1{END}Host: "), F.coalesce(host, F.lit("")), F.lit(END + END))
    http_head = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                         F.octet_length("payload").cast("string"), F.lit(END + END))
    request = record([("WARC-Type", F.lit("request")), ("WARC-Record-ID", record_id("request", *identity)),
                      ("WARC-Concurrent-To", response), *common,
                      ("Content-Type", F.lit("application/http; msgtype=request"))], request_text)
    capture = record([
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", response), *common,
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(revisit, record_id("response", F.col("original.key"), F.col("original.url"), F.col("digest")))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
    ], F.concat(http_head, F.when(revisit, "").otherwise(F.col("payload"))))
    metadata = record([("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", record_id("metadata", *identity)),
                       ("WARC-Concurrent-To", response), *common, ("Content-Type", F.lit("application/warc-fields"))],
                      F.coalesce(F.concat(F.lit("key: "), F.col("key").cast("string"), F.lit(END)), F.lit("")))
    three = F.concat_ws(END + END, request, capture, metadata)
    three_rows = rows.select(three.alias("value"))
    three_rows.write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


class Stream:
    """Bytes of a plain or gzip file, decompressed as they are read."""

    def __init__(self, content: bytes):
        self.rest, self.ready, self.at = memoryview(content), bytearray(), 0
        self.gzip = content[:2] == b"\x1f\x8b"
        self.unzip = zlib.decompressobj(31)

    def more(self) -> bool:
        if not len(self.rest):
            return False
        part, self.rest = self.rest[:1 << 18], self.rest[1 << 18:]
        del self.ready[:self.at]
        self.at = 0
        while self.gzip and len(part):
            self.ready += self.unzip.decompress(part)
            part = memoryview(self.unzip.unused_data)
            if self.unzip.eof:
                self.unzip = zlib.decompressobj(31)
        self.ready += part
        return True

    def until(self, mark: bytes) -> bytes | None:
        seen = 0
        while (end := self.ready.find(mark, self.at + seen)) < 0:
            seen = max(0, len(self.ready) - self.at - len(mark))
            if not self.more():
                return None
        found = bytes(self.ready[self.at:end])
        self.at = end + len(mark)
        return found

    def take(self, n: int) -> bytes:
        while len(self.ready) - self.at < n and self.more():
            pass
        found = bytes(self.ready[self.at:self.at + n])
        self.at += len(found)
        return found


def fields_of(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, mark, value in pairs if mark}


def parse_archive(content: bytes, with_payload: bool) -> Iterator[tuple]:
    """Records of one archive, in the layout of ``RECORD``; block lengths decide where records end."""
    stream = Stream(content)
    while (head := stream.until(b"\r\n\r\n")) is not None:
        headers = fields_of(head.split(b"\r\n")[1:])
        block = stream.take(int(headers.get("content-length", 0)))
        stream.take(4)
        kind = headers.get("warc-type")
        payload, fields = None, None
        if kind == "response":
            payload = block.partition(b"\r\n\r\n")[2]
        elif kind == "metadata":
            fields = fields_of(block.split(b"\r\n"))
        yield (headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
               headers.get("warc-target-uri"), None if payload is None else len(payload),
               None if payload is None else hashlib.sha256(payload).hexdigest(), fields,
               payload.decode("utf-8", "replace") if with_payload and payload is not None else None)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per capture of all archives under ``path``.

    Columns: ``capture_id``, ``uri``, ``response`` (type, payload size and digest, refers-to,
    payload), ``request_id`` and ``metadata`` (a map). Records of a capture may lie in
    different files. A capture without request or metadata has nulls there; records tied to
    no response are left out. ``with_payload=False`` leaves payload texts behind.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in RECORD.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                part, size = [], 0
                for found in parse_archive(content, with_payload):
                    part.append(found)
                    size += len(found[-1] or "")
                    if len(part) >= 5000 or size > 1 << 24:
                        yield pd.DataFrame(part, columns=names).astype(object).where(lambda x: x.notna(), None)
                        part, size = [], 0
                if part:
                    yield pd.DataFrame(part, columns=names).astype(object).where(lambda x: x.notna(), None)

    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInPandas(parse, RECORD)
    of = lambda kinds, value: F.first(F.when(F.col("record_type").isin(*kinds), value), ignorenulls=True)
    return (
        records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
        .agg(of(["response", "revisit"], F.col("uri")).alias("uri"),
             of(["response", "revisit"], F.struct("record_type", "payload_bytes", "payload_digest", "refers_to", "payload")).alias("response"),
             of(["request"], F.col("record_id")).alias("request_id"),
             of(["metadata"], F.col("fields")).alias("metadata"))
        .where("response is not null"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all crawled pages, read the archives back and resolve each page's full payload."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    folder = work_path(spark, "archives")
    write_archives(pages, f"{folder}/warc")
    read_archives(spark, f"{folder}/warc", with_payload=False).select(
        "capture_id", F.col("metadata")["key"].cast("long").alias("page_id"), "response.*",
    ).drop("payload").write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures")
    originals = captures.where("record_type = 'response'").select(
        F.col("capture_id").alias("refers_to"), F.col("page_id").alias("original"),
        F.col("payload_bytes").alias("original_bytes"), F.col("payload_digest").alias("original_digest"))
    return captures.join(originals, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "original_digest").alias("payload_digest"),
        "record_type", F.col("original").alias("refers_to"))
