"""Web pages as WARC archives, and the merged index of their captures.

Archives are written by Spark's text writer, one record per row: a record's closing
blank lines are the line separator. Equal payloads are stored once; later pages
with the same payload become revisit records. Reading them back gives a sorted run
of captures per archive. The runs are stored, cut into key ranges of bounded size and
merged by URL key and time within each range.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans.workspace import materialize, new_scratch

#: payloads under this size are always stored
MIN_REVISIT_BYTES = 100
#: payloads in one archive come to this at most, unless one alone is larger
ARCHIVE_BYTES = 1 << 28
#: pages up to each size share archives, so few large pages don't make all archives short
PAGE_SIZES = (1 << 16, 1 << 22, 1 << 31)
#: captures that one task merges, about
CAPTURES_PER_RANGE = 200_000
#: used where a page has no time of capture
UNKNOWN_TIME = "1970-01-01T00:00:00Z"

RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(html: Column, size: Column) -> Column:
    """The text of a record up to its two closing line ends."""
    crlf = F.lit("\r\n")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n")
    )
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(size)
    target = F.coalesce(
        F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), F.concat(F.lit(RECORD_ID), "page_id")
    )
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.concat(F.lit("\r\nWARC-Record-ID: <" + RECORD_ID), F.col("page_id"), F.lit(">")),
        F.concat(F.lit("\r\nWARC-Date: "), F.col("time")),
        F.concat(F.lit("\r\nWARC-Target-URI: "), target),
        F.concat(F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(
            revisit,
            F.concat(
                F.lit("\r\nWARC-Profile: " + REVISIT_PROFILE + "\r\nWARC-Refers-To: <" + RECORD_ID),
                F.col("refers_to"),
                F.lit(">"),
            ),
        ).otherwise(""),
        F.concat(F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), block),
        F.concat(crlf, crlf, http, F.when(revisit, "").otherwise(html)),
    )


def write_archives(pages: DataFrame, folder: str, time_column: str | None = None, compress: bool = False) -> None:
    """Write ``pages(page_id, url, html)`` as WARC files under ``folder``.

    A null ``html`` is an empty payload, a null ``url`` is named after the page. Of
    pages with equal payloads of 100 bytes or more, the one with the smallest
    ``page_id`` is a response and the others revisit it. Rows that share that
    ``page_id`` are all responses. Rows without a ``page_id`` can't be named in an archive and raise an
    error. ``time_column`` holds timestamps of capture.
    """
    html = F.coalesce("html", F.lit(""))
    time = F.date_format(time_column, "yyyy-MM-dd'T'HH:mm:ss'Z'") if time_column else F.lit(None)
    rows = pages.select(
        F.coalesce("page_id", F.raise_error(F.lit("a page has no page_id")).cast("long")).alias("page_id"),
        "url",
        html.alias("html"),
        F.coalesce(time, F.lit(UNKNOWN_TIME)).alias("time"),
        F.sha2(html, 256).alias("digest"),
    )
    size = F.octet_length("html")
    payloads = rows.groupBy("digest").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last"), F.max(size).alias("size")
    )
    scratch = new_scratch(pages.sparkSession, "archives")
    payloads = materialize(payloads, f"{scratch}/payloads")
    largest = payloads.agg(F.max("size")).first()[0] or 0
    first = payloads.where((F.col("size") >= MIN_REVISIT_BYTES) & F.expr("first < last")).select("digest", "first")
    # Stored alone, its true size is known when the join is planned, and pages only move if it is large.
    first = materialize(first, f"{scratch}/repeated")
    above = -1
    for limit in PAGE_SIZES:
        if above >= largest:
            break
        placed = (
            rows.where((size > above) & (size <= limit))
            .join(first, "digest", "left")
            .withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))
        )
        (
            placed.select(_record(F.col("html"), size).alias("value"))
            .write.mode("errorifexists" if above < 0 else "append")
            .option("lineSep", "\r\n\r\n")
            .option("maxRecordsPerFile", max(1, ARCHIVE_BYTES // limit))
            .option("compression", "gzip" if compress else "none")
            .text(folder)
        )
        above = limit


def records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """The offset, header fields (names in lower case) and block of each record."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = (line.split(b":", 1) for line in data[at:end].split(b"\r\n")[1:])
        header = {name.decode().lower(): value.strip().decode() for name, value in fields}
        start = end + 4
        stop = start + int(header["content-length"])
        yield at, header, data[start:stop]
        at = stop + 4


def url_key(url: str) -> str:
    """A sort key that brings a domain and its subdomains together: ``com,example)/path``."""
    _, found, rest = url.partition("://")
    if not found:
        return url.lower()
    cut = min((k for k in map(rest.find, "/?#") if k >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:].partition("#")[0].lower()


CAPTURE = (
    "url_key string, time string, page_id long, record_type string, refers_to long,"
    " payload_digest string, payload_bytes long, archive string, record_offset long"
)
ORDER = ("url_key", "time", "page_id")


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of captures per archive."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            data = content.as_buffer().to_pybytes()
            if data[:2] == b"\x1f\x8b":
                data = gzip.decompress(data)
            run = []
            for offset, header, block in records(data):
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit = header["warc-type"] == "revisit"
                digest = header["warc-payload-digest"].removeprefix("sha256:")
                if revisit:  # the payload is elsewhere; its size stands in the kept HTTP header
                    lines = dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])
                    size = int(lines[b"Content-Length"])
                else:
                    size = len(payload)
                    if hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload at {offset} of {path.as_py()}")
                number = lambda name: int(header[name].strip("<>").removeprefix(RECORD_ID))
                run.append(
                    (url_key(header["warc-target-uri"]), header["warc-date"], number("warc-record-id"),
                     header["warc-type"], number("warc-refers-to") if revisit else None, digest, size,
                     path.as_py(), offset)
                )
            run.sort(key=lambda capture: capture[:3])
            columns = list(zip(*run, strict=True)) or [()] * 9
            types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = [field.split()[0] for field in CAPTURE.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def merge_runs(runs: list[list]) -> Iterator[tuple[int, int]]:
    """``(run, position)`` of all entries of sorted runs, in order, by a loser tree.

    Each inner node keeps the loser of its match, so the next entry of the winning
    run only plays against the losers on its way to the root.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    place = [0] * width
    key: list = [runs[k][0] if k < len(runs) and runs[k] else None for k in range(width)]

    def before(a: int, b: int) -> bool:
        if key[a] is None or key[b] is None:
            return key[b] is None and (key[a] is not None or a < b)
        return (key[a], a) < (key[b], b)

    winners, losers = [0] * width + list(range(width)), [0] * width
    for node in range(width - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if width > 1 else 0
    while key[best] is not None:
        yield best, place[best]
        place[best] += 1
        key[best] = runs[best][place[best]] if place[best] < len(runs[best]) else None
        node = (best + width) // 2
        while node:
            if before(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of all runs that lie in one key range, merged into one."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    keys = list(zip(*(table[name].to_pylist() for name in (*ORDER, "record_offset")), strict=True))
    named = table["archive"].combine_chunks().dictionary_encode()
    archive = np.argsort(np.argsort(named.dictionary.to_pylist()))[np.asarray(named.indices)]
    grouped = np.argsort(archive, kind="stable")
    runs = [own.tolist() for own in np.split(grouped, np.flatnonzero(np.diff(archive[grouped])) + 1)]
    for own in runs:  # in order already, which takes one look at each, unless a shuffle swapped blocks
        own.sort(key=keys.__getitem__)
    order = [runs[run][at] for run, at in merge_runs([[keys[i][:3] for i in own] for own in runs])]
    yield from table.take(pa.array(order, pa.int64())).combine_chunks().to_batches()


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives under ``folder``, ordered by URL key, time and page.

    Each archive is read once, and its sorted run stored. Spark samples the stored keys
    to cut them into ranges of about equal size; a URL with very many captures is cut by
    time and page. The number of ranges grows with the captures, so a task merges about
    as many at any size. Partitions follow each other in order. An empty folder gives no rows.
    """
    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = materialize(archives.mapInArrow(_captures, CAPTURE), f"{new_scratch(spark, 'captures')}/runs")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), runs.count() // CAPTURES_PER_RANGE + 1)
    return runs.repartitionByRange(ranges, *ORDER, "archive", "record_offset").mapInArrow(_merge, CAPTURE)
