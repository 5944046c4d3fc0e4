"""WARC archives of web pages, and an index that finds captures without scanning archives.

Archives are plain text files in a shared folder, written and committed by Spark. A capture index
lists where each record lies, sorted by the address with its host reversed, so one site's pages
lie together. The sorted lines are kept in compressed blocks; a small directory holds the first key
of each block. A lookup searches the directory, then one block, then reads one range of an archive.

Page contents are never shuffled: digests find equal pages, archives are written where the pages are
read, and what the index lists is read by range.
"""

from __future__ import annotations

import base64
import bisect
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.llm.storage import join_side, written

RECORD_END = "\r\n\r\n"
LINES_PER_BLOCK = 1_000
ARCHIVE_BYTES = 16 << 20
BYTES_AT_ONCE = 4 << 20


def reversed_host_key(url: str | None) -> str:
    """``com,example,www)/path?query`` for ``http://www.example.com/path?query``."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname or ""
    except ValueError:  # an address that cannot be taken apart is its own key
        return url or ""
    return f"{','.join(reversed(host.lower().split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


@F.pandas_udf(StringType())
def base32(digest: pd.Series) -> pd.Series:
    return digest.map(lambda d: base64.b32encode(d).decode())


def records(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
            min_payload: int = 0) -> DataFrame:
    """One WARC record (``record``) for each page.

    Among pages with the same payload of at least ``min_payload`` bytes, the one with the largest id
    becomes a response; the others become revisits that name it and leave the payload out.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    captured = pages.select(F.col(id_col).cast("long").alias("_id"), F.regexp_replace(F.col(url_col), r"[\x00-\x20]", "%20").alias("_url"),
                            html.alias("_html"), F.octet_length(html).cast("long").alias("_bytes"),
                            F.sha1(html).alias("_sha1"))
    originals = written(captured.where(F.col("_bytes") >= min_payload).groupBy(F.col("_sha1").alias("_of"))
                        .agg(F.max("_id").alias("_original"), F.count("*").alias("_copies")).where("_copies > 1").drop("_copies"), "repeated-pages")
    joined = captured.join(join_side(originals), F.col("_sha1") == F.col("_of"), "left").withColumn("_digest", base32(F.unhex("_sha1")))
    revisit = F.col("_original").isNotNull() & ~F.col("_id").eqNullSafe(F.col("_original"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("_bytes"),
                    F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("_html")))

    def page_name(page_id):
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), page_name(F.col("_id")),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: "), F.coalesce(F.col("_url"), F.lit("about:blank")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("_digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                       "\r\nWARC-Refers-To: "), page_name(F.col("_original")))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit("\r\n\r\n"))
    return joined.select(F.concat(head, block).alias("record"))


def write_archives(record_rows: DataFrame, path: str, records_per_file: int) -> None:
    """Writes records to uncompressed archive files; the task that writes a file needs no memory for it."""
    record_rows.write.option("lineSep", RECORD_END).option("maxRecordsPerFile", records_per_file).text(path)


def open_archive(path: str) -> pa.NativeFile:
    """An archive file for reading by range, on whatever file system holds it."""
    system, name = fs.FileSystem.from_uri(path.removeprefix("file:"))
    return system.open_input_file(name)


def read_range(archive: pa.NativeFile, at: int, length: int) -> bytes:
    archive.seek(at)
    return archive.read(length)


def header_fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)


def scan(content: memoryview | bytes) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Place, length and header fields of each record of an archive."""
    at = 0
    while at < len(content):
        body = content.find(b"\r\n\r\n", at) + 4
        fields = header_fields(content[at:body])
        end = body + int(fields["Content-Length"])
        yield at, end - at, fields
        at = end + len(RECORD_END)


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def build_index(spark: SparkSession, archives: str, index: str) -> None:
    """Writes the capture index of all archive files below a folder.

    Lines are ``key, file, place, length`` and sorted over all files; each row of the index is a
    block of up to ``LINES_PER_BLOCK`` of them with its first and last key.
    """
    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = [(reversed_host_key(f["WARC-Target-URI"]), name, at, length) for at, length, f in scan(content.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["key", "file", "at", "length"])

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def block(lines: list[tuple]) -> pa.RecordBatch:
            text = "\n".join("\t".join(map(str, line)) for line in lines)
            return pa.RecordBatch.from_arrays([pa.array([lines[0][0]]), pa.array([lines[-1][0]]), pa.array([len(lines)]),
                                               pa.array([zlib.compress(text.encode())], pa.binary())],
                                              names=["first_key", "last_key", "captures", "lines"])

        for batch in batches:
            waiting += zip(*[c.to_pylist() for c in batch.columns])
            while len(waiting) >= LINES_PER_BLOCK:
                yield block(waiting[:LINES_PER_BLOCK])
                del waiting[:LINES_PER_BLOCK]
        if waiting:
            yield block(waiting)

    lines = archive_files(spark, archives).mapInArrow(captures, "key string, file string, at long, length long")
    (lines.repartitionByRange("key", "file", "at").sortWithinPartitions("key", "file", "at")
     .mapInArrow(compressed, "first_key string, last_key string, captures long, lines binary").write.parquet(index))


def block_lines(data: bytes) -> list[tuple[str, str, int, int]]:
    rows = (line.rsplit("\t", 3) for line in zlib.decompress(data).decode().split("\n"))
    return [(key, file, int(at), int(length)) for key, file, at, length in rows]


def find_captures(spark: SparkSession, index: str, urls: Iterable[str]) -> list[tuple[str, str, int, int]]:
    """Where the captures of a few given addresses lie: the directory is searched first, then the blocks named there."""
    directory = sorted((r.first_key, r.last_key) for r in spark.read.parquet(index).select("first_key", "last_key").collect())
    firsts, found = [d[0] for d in directory], []
    for key in sorted({reversed_host_key(u) for u in urls}):
        first = max(0, bisect.bisect_left(firsts, key) - 1)
        wanted = [d for d in directory[first:bisect.bisect_right(firsts, key)] if d[0] <= key <= d[1]]
        for low, high in wanted:
            blocks = spark.read.parquet(index).where((F.col("first_key") == low) & (F.col("last_key") == high))
            for row in blocks.select("lines").collect():
                lines = block_lines(bytes(row.lines))
                at = bisect.bisect_left(lines, (key,))
                while at < len(lines) and lines[at][0] == key:
                    found.append(lines[at])
                    at += 1
    return sorted(set(found))


def look_up(spark: SparkSession, index: str, urls: Iterable[str]) -> list[tuple]:
    """The captures of a few addresses (see ``parse_record``), reading nothing of the archives but their ranges."""
    found = []
    for _, file, at, length in find_captures(spark, index, urls):
        with open_archive(file) as archive:
            found.append(parse_record(read_range(archive, at, length)))
    return found


def parse_record(record: bytes) -> tuple:
    """Page id, payload, digest, type, named original, and the size of the full payload."""
    head_end = record.index(b"\r\n\r\n") + 4
    fields = header_fields(record[:head_end])
    body = record.index(b"\r\n\r\n", head_end) + 4
    size = int(header_fields(record[head_end:body])["Content-Length"])

    def number(name: str) -> int | None:
        digits = fields.get(name, "")[len("<urn:page:"):-1]
        return int(digits) if digits else None

    return (number("WARC-Record-ID"), record[body:].decode("utf-8", "replace"), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            fields["WARC-Type"], number("WARC-Refers-To"), size)


def read_captures(spark: SparkSession, index: str, *, with_payload: bool = True) -> DataFrame:
    """Reads every capture that the index lists from the range it names.

    Columns: ``page_id``, ``payload`` (null in revisits), ``payload_digest``, ``record_type``,
    ``refers_to``, ``payload_bytes``. Only the index is shuffled, so that a task reads an archive from front to back.
    """
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                _, files, places, lengths = zip(*block_lines(data.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array(files), pa.array(places), pa.array(lengths)], names=["file", "at", "length"])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        page, payload, digest, kind, original, size = zip(*rows)
        kept = [p if with_payload and k == "response" else None for p, k in zip(payload, kind)]
        return pa.RecordBatch.from_arrays(
            [pa.array(page, pa.int64()), pa.array(kept, pa.string()), pa.array(digest), pa.array(kind), pa.array(original, pa.int64()),
             pa.array(size, pa.int64())], names=["page_id", "payload", "payload_digest", "record_type", "refers_to", "payload_bytes"])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, archive, rows, held = None, None, [], 0
        for batch in batches:
            for file, at, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    name, archive = file, open_archive(file)
                rows.append(parse_record(read_range(archive, at, length)))
                held += length
                if held > BYTES_AT_ONCE:
                    yield packed(rows)
                    rows, held = [], 0
        if rows:
            yield packed(rows)

    listed = spark.read.parquet(index).select("lines").mapInArrow(lines, "file string, at long, length long")
    return (listed.repartition("file").sortWithinPartitions("file", "at")
            .mapInArrow(ranges, "page_id long, payload string, payload_digest string, record_type string, "
                                "refers_to long, payload_bytes long"))


def archive_pages(pages: DataFrame, folder: str, **columns) -> DataFrame:
    """Writes pages to archives below ``folder``, indexes them and reads every capture back.

    Null pages count as empty, and addresses may be null or repeated. Rows that repeat the largest
    id of a payload are all responses. An empty table gives no captures. Archive files hold about
    ``ARCHIVE_BYTES`` by the average page of the part of the table that has the longest ones.
    """
    spark = pages.sparkSession
    html = F.octet_length(columns.get("html_col", "html"))
    longest = pages.groupBy(F.spark_partition_id()).agg(F.avg(F.coalesce(html, F.lit(0)) + 600).alias("bytes")).agg(F.max("bytes")).first()[0] or 600
    write_archives(records(pages, **columns), f"{folder}/archives", max(1, int(ARCHIVE_BYTES / longest)))
    build_index(spark, f"{folder}/archives", f"{folder}/index")
    return read_captures(spark, f"{folder}/index")
