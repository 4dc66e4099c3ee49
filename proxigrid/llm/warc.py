"""Write web pages as WARC archives and read selected records back by their byte ranges.

The index comes first: from the lengths of the records alone it fixes each one's archive and offset.  The
pages are then read again, and the archives written in that order, so no other copy of the payloads is kept.  A reader takes the index rows it wants, sorted by place, and
fetches neighbouring records with one read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxigrid.llm.workspace import LAST_ID, Workspace, step_settings

ARCHIVE_BYTES = 1 << 30
LEAST_SHARED = 100
GAP = 1 << 16
MOST_READ = 1 << 23
TASK_BYTES = 1 << 27
PASSES = 2
BREAK = "\r\n\r\n"

RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null; line breaks in the value are escaped."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), safe), F.lit(""))


def records(work: Workspace, pages: DataFrame, date: str) -> DataFrame:
    """Each page with its record: all of it but the two line breaks that end it."""
    html = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"),
                        F.sha2(html.cast("binary"), 256).alias("digest"), F.octet_length(html).alias("bytes"))
    order = F.coalesce("page_id", F.lit(LAST_ID))
    shared = work.save(rows.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest").agg(F.min(order).alias("original"), F.max(order).alias("last"))
                       .where("original < last").drop("last"), "shared")
    rows = rows.join(shared, "digest", "left").withColumn("refers_to", F.when(order > F.col("original"), F.col("original")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(BREAK))
    block = F.when(F.col("refers_to").isNull(), F.concat(http, "html")).otherwise(http)
    head = F.concat(
        F.lit("WARC/1.1"), _header("WARC-Type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        _header("WARC-Record-ID", _urn(F.col("page_id"))), _header("WARC-Date", F.lit(date)), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(F.col("refers_to").isNotNull(), F.concat(_header("WARC-Refers-To", _urn(F.col("refers_to"))), _header(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(BREAK))
    return rows.select("page_id", "url", "digest", F.concat(head, block).alias("record"))


def write_archives(spark: SparkSession, pages: DataFrame, date: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write pages (page_id, url, html) as WARC files in the shared folder; returns their index.

    Of pages with equal html of 100 bytes or more, that with the smallest page_id is a response, and the
    others are revisits of it without a payload.  A null html is empty; a null page_id comes last.  The index
    has page_id, url, digest, path, offset and length of each record.
    """
    work = Workspace(spark, "warc")
    made = records(work, pages, date)
    sized = work.save(made.select("page_id", "url", "digest", (F.octet_length("record") + len(BREAK)).cast("long").alias("length")), "sizes")
    total = sized.agg(F.sum("length")).first()[0] or 0
    archives = max(-(-total // archive_bytes), 4 * spark.sparkContext.defaultParallelism)
    # rows that are equal in these columns have equal records, so their order doesn't matter
    keys = ["page_id", "digest", "url"]
    archive = F.pmod(F.xxhash64(*keys), F.lit(archives)).cast("int")
    before = Window.partitionBy("archive").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    index = work.save(sized.withColumn("archive", archive).withColumn("offset", F.sum("length").over(before) - F.col("length")), "index")
    folder = f"{work.root}/archives"
    for i in range(PASSES):  # each pass shuffles only its own archives' payloads, and frees that disk when it ends
        rows = made.withColumn("archive", archive).where(F.col("archive") % PASSES == i)
        rows = rows.repartition(archives, "archive").sortWithinPartitions("archive", *keys)
        with step_settings(spark):
            rows.select("archive", "record").write.partitionBy("archive").option("lineSep", BREAK).text(f"{folder}/{i}")
    work.drop("sizes", "shared")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(folder).select("path")
    files = files.withColumn("archive", F.regexp_extract("path", r"archive=(\d+)/", 1).cast("int"))
    return index.join(files, "archive").select("page_id", "url", "digest", "path", "offset", "length")


def parse_record(data: bytes) -> tuple:
    """The fields of RECORD from the bytes of one record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:x-page:(-?\d+)>", fields.get(name, ""))) else None
    size = int(http.rpartition(b": ")[2])
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), size, fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"], page("WARC-Refers-To"), payload


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in RECORD.split(", ")]
    for batch in batches:
        wanted = list(zip(*(batch[c].to_pylist() for c in ("path", "offset", "length")), strict=True))
        begin = 0
        while begin < len(wanted):
            path, start, length = wanted[begin]
            end, stop = begin + 1, start + length
            while end < len(wanted) and wanted[end][0] == path and wanted[end][1] - stop <= GAP and wanted[end][1] + wanted[end][2] - start <= MOST_READ:
                stop = wanted[end][1] + wanted[end][2]
                end += 1
            files, name = FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
            with files.open_input_file(name) as file:
                data = file.read_at(stop - start, start)
            rows = [parse_record(data[o - start: o - start + n]) for _, o, n in wanted[begin:end]]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
            begin = end


def read_records(index: DataFrame) -> DataFrame:
    """The records of some index rows, with their payloads (revisits have none); see RECORD."""
    # index rows are small whatever they point to, so the bytes to fetch set the number of tasks
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(-(-total // TASK_BYTES), index.sparkSession.sparkContext.defaultParallelism)
    places = index.select("path", "offset", "length").repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset")
    return places.mapInArrow(_fetch, RECORD)


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read all records back, and state what each holds; digests are of the bytes read."""
    index = write_archives(spark, spark.read.parquet(f"{data_dir}/pages.parquet"), "2024-03-01T00:00:00Z")
    digest = F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    original = F.nullif("refers_to", F.lit(LAST_ID))
    return read_records(index).select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", original.alias("refers_to"))
