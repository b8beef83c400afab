"""Web archives: pages written as WARC files with revisit records, and one ordered index over them.

Each task writes one archive whose records are sorted by URL key and time: a sorted run.
The runs are merged with a loser tree, range by range of the key, so that the index lists
the capture history of every URL in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.operators.joins import sized_broadcast
from runway.session import materialize, new_work_dir
from runway.sources.tables import read_table

LEAST_REVISIT_BYTES = 0  # equal payloads of at least this size are stored once
RECORDS_PER_ARCHIVE = 2_000
LINE = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
INDEX = {"page_id": "bigint", "payload_bytes": "bigint", "payload_digest": "string", "record_type": "string", "refers_to": "bigint",
         "url": "string", "captured": "string", "archive": "string", "record_offset": "bigint", "run_position": "bigint"}


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, built from the hexadecimal digest, five digits (20 bits) at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def url_key(url: Column) -> Column:
    """Sort key of a URL: host parts from the top domain down, then path and query, in lower case."""
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\d*\.)?|#.*$", "")
    host = F.regexp_extract(plain, r"^[^/?:]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(plain, r"^[^/?:]*", ""))


def warc_records(pages: DataFrame, captured_at: Column) -> DataFrame:
    """One WARC record per page as text, with its sort key: (url_key, captured, page_id, record)."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20").alias("url"), F.coalesce("html", F.lit("")).alias("html"),
                        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"),
                        F.octet_length(payload).alias("size"), base32_sha1(payload).alias("digest"), F.unhex(F.sha2(payload, 256)).alias("content"))
    repeats = materialize(rows.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("content").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"), "payloads")
    rows = rows.join(sized_broadcast(repeats), "content", "left")
    revisit = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=UTF-8{LINE}Content-Length: "), "size", F.lit(LINE * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    head = F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{LINE}WARC-Record-ID: "), name(F.col("page_id")),
        F.coalesce(F.concat(F.lit(f"{LINE}WARC-Target-URI: "), "url"), F.lit("")),
        F.lit(f"{LINE}WARC-Date: "), "captured",
        F.lit(f"{LINE}WARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit(f"{LINE}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{LINE}WARC-Refers-To: "), name(F.col("first")))).otherwise(""),
        F.lit(f"{LINE}Content-Type: application/http;msgtype=response{LINE}Content-Length: "), F.octet_length(block), F.lit(LINE * 2))
    return rows.select(url_key(F.col("url")).alias("url_key"), "captured", "page_id", F.concat(head, block).alias("record"))


def write_archives(pages: DataFrame, captured_at: Column, path: str) -> None:
    """Write pages as gzip-compressed WARC files, each sorted by URL key and capture time."""
    records = warc_records(pages, captured_at).sortWithinPartitions("url_key", "captured", "page_id")
    records.select("record").write.option("lineSep", LINE * 2).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def parse_records(data: bytes) -> Iterator[tuple]:
    """The index entry of each record of one archive, in order; payload digests are computed anew."""
    at = position = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:head_end].decode().split(LINE)[1:])
        start = head_end + 4
        end = start + int(head["Content-Length"])
        http_end = data.index(b"\r\n\r\n", start, end) + 4
        number = lambda name: int(text) if (text := head[name][len("<urn:page:"):-1]) else None
        if head["WARC-Type"] == "response":
            size, refers_to = end - http_end, None
            digest = base64.b32encode(hashlib.sha1(memoryview(data)[http_end:end]).digest()).decode()
        else:
            size = int(data[start:http_end].rsplit(b"Content-Length: ", 1)[1])
            refers_to, digest = number("WARC-Refers-To"), head["WARC-Payload-Digest"].removeprefix("sha1:")
        yield number("WARC-Record-ID"), size, digest, head["WARC-Type"], refers_to, head.get("WARC-Target-URI"), head["WARC-Date"], at, position
        at, position = end + 4, position + 1


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The index entries of all archives under ``path``; run_position orders those of one archive."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                entries = list(parse_records(gzip.decompress(content.as_buffer())))
                archive = name.as_py().rsplit("/", 1)[-1]
                columns = list(zip(*entries)) if entries else [[]] * 9
                columns.insert(7, [archive] * len(entries))
                types = [pa.int64() if t == "bigint" else pa.string() for t in INDEX.values()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list(INDEX))

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, ", ".join(f"{k} {v}" for k, v in INDEX.items())).withColumn("url_key", url_key(F.col("url")))


def merged(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of (key, ...) with a loser tree: one comparison a level for each entry."""
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    size = len(sources)

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (heads[a][0], a) < (heads[b][0], b)

    # losers[n] is the run that lost the match at inner node n; leaves are nodes size .. 2 * size - 1.
    losers, winner = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winner[1] if size > 1 else 0
    while size and heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        node = (best + size) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merge_index(entries: DataFrame) -> DataFrame:
    """Entries of all runs in one global order: by URL key, capture time and page.

    Keys are dealt into ranges; in each, the slices of all runs are merged. Ranges are cut
    within a URL too, so no URL is too frequent. key_range and range_position give the order.
    """
    keys = ["url_key", "captured", "page_id"]
    dealt = entries.repartitionByRange(*keys, "archive", "run_position").sortWithinPartitions("archive", "run_position")
    names = dealt.columns
    columns = [names.index(c) for c in (*keys, "archive")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, runs, total = [], {}, 0
        for batch in batches:
            held.append(batch)
            for i, (key, captured, page, archive) in enumerate(zip(*(batch.column(c).to_pylist() for c in columns))):
                runs.setdefault(archive, []).append(((key, captured, page is not None, page or 0), total + i))
            total += len(batch)
        if held:
            order = pa.array([at for _, at in merged(list(runs.values()))], pa.int64())
            table = pa.Table.from_batches(held).take(order)
            table = table.append_column("key_range", pa.array([TaskContext.get().partitionId()] * total, pa.int32()))
            yield from table.append_column("range_position", pa.array(range(total), pa.int64())).to_batches(max_chunksize=10_000)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dealt.schema)
    return dealt.mapInArrow(run, f"{schema}, key_range int, range_position bigint")


def archived(pages: DataFrame, captured_at: Column, path: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``path``; return their merged index.

    Of pages with equal payloads, that with the smallest page_id is stored (``response``);
    the others are ``revisit`` records that refer to it. Null html is an empty payload, a
    null url has an empty key. Pages without an id, and rows that repeat the smallest id,
    are stored in full. Other columns are not read.
    """
    write_archives(pages, captured_at, path)
    return merge_index(materialize(read_archives(pages.sparkSession, path), "capture-runs"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages archived and read back. Pages carry no capture time; their ids number the captures."""
    captured_at = F.timestamp_seconds(F.coalesce("page_id", F.lit(0)))
    return archived(read_table(spark, tables_dir, "pages"), captured_at, new_work_dir(spark, "warc"))
