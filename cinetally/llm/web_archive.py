"""Store web pages as WARC archives with one globally ordered index of all captures.

Each task writes an archive of the pages it holds, in the order in which they come, and a run of
index entries sorted by URL key and time. The runs are then merged: every task of the merge
takes one range of keys, of which each run gives it a sorted piece, and a loser tree
puts the pieces in order with one path of comparisons per entry. So the history of a URL
stands together in the index, however many archives its captures are spread over, and no page
is moved for it.

A payload that was captured before is stored once: further captures are revisit records that
refer to it. Records are compressed one by one, so each is read on its own.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.config import fresh_checkpoint_path
from cinetally.llm.files import file_system
from cinetally.llm.wordhash import text_slices
from cinetally.operators.lineage import materialize

# Smaller payloads are stored each time.
MIN_REVISIT_BYTES = 1000
# Captures that one task of the merge puts in order, and sampled keys per range that decide where ranges end.
RANGE_CAPTURES = 200_000
SAMPLED_KEYS = 10

ENTRY = "url_key string, captured long, id long, path string, offset long, length long"
KEY = ["url_key", "captured", "id"]
UNKNOWN = -(2**63)  # sorts captures without an id or a time first


def url_key(url: str | None) -> str:
    """The host's labels from the last to the first, then path and query: pages of a site sort together."""
    host, path = re.fullmatch(r"(?:(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*))?([^#]*)(?:#.*)?", url or "", re.DOTALL).groups()
    name = re.sub(r"^www\d*\.|:(80|443)?$", "", (host or "").rsplit("@")[-1].lower())
    return f"{','.join(reversed(name.split('.')))}){path or '/'}" if url else ""


def record(kind: str, id_: int | None, url: str | None, captured: int | None, digest: str, size: int, refers_to: int | None,
           payload: bytes) -> bytes:
    """One compressed WARC record of an HTTP response; a revisit has the head of the response only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = head + payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:capture:{'' if id_ is None else id_}>",
        "WARC-Date": datetime.fromtimestamp(captured or 0, timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<urn:capture:{refers_to}>" if kind == "revisit" else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if kind == "revisit" else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's fields, the size of the payload it was written for, and the payload it holds."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def _write(folder: str):
    """Write the pages of a task to an archive; return its index entries in order."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only a finished task's archive is in the index, so one that is repeated does no harm.
        path = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        entries, offset, out = [], 0, None
        for batch in text_slices(batches, "payload"):
            for row in batch.to_pylist():
                if out is None:
                    system, name = file_system(path)
                    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
                    out = system.open_output_stream(name, compression=None)
                kind = "response" if row["refers_to"] is None else "revisit"
                data = record(kind, row["id"], row["url"], row["captured"], row["digest"], row["size"], row["refers_to"],
                              (row["payload"] or "").encode())
                out.write(data)
                entries.append((url_key(row["url"]), *[UNKNOWN if row[c] is None else row[c] for c in ("captured", "id")], path, offset, len(data)))
                offset += len(data)
        if out is not None:
            out.close()
            yield _as_batch(sorted(entries))

    return run


def _as_batch(entries: Sequence[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in ENTRY.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*entries)], names=names)


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs into one with a loser tree.

    Inner nodes hold the run that lost there. When the winner's next entry comes up, only
    the matches on its way to the root are played again.
    """
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    losers: list[int | None] = [None] * len(runs)

    def play(run: int) -> int | None:
        node = (run + len(runs)) // 2
        while node:
            other = losers[node]
            if other is None:  # the first to arrive here waits for its opponent
                losers[node] = run
                return None
            if heads[run] is None or (heads[other] is not None and heads[other] < heads[run]):
                losers[node], run = run, other
            node //= 2
        return run

    winner = None
    for run in range(len(runs)):
        winner = play(run)
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        winner = play(winner)


def _pieces(bounds: list[tuple]):
    """Cut each run into a piece per range of keys."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [tuple(row.values()) for row in batch.to_pylist()]
            keys = [(bisect_right(bounds, row[:3]), row[3]) for row in rows]
            starts = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
            entries = pa.ListArray.from_arrays(pa.array([*starts, len(rows)], pa.int32()), batch.to_struct_array())
            yield pa.RecordBatch.from_arrays([pa.array([keys[i][0] for i in starts], pa.int32()), entries], names=["range", "entries"])

    return run


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the pieces of each range; they arrive range by range."""
    pieces = ((number, entries) for batch in batches for number, entries in
              zip(batch.column("range").to_pylist(), batch.column("entries")))
    for _, group in groupby(pieces, lambda piece: piece[0]):
        merged = merge_runs([[tuple(e.values()) for e in entries.as_py()] for _, entries in group])
        while part := list(islice(merged, 10_000)):
            yield _as_batch(part)


def merge_index(entries: DataFrame) -> DataFrame:
    """Sorted runs of index entries as one table, ordered by URL key, time and id over all its partitions.

    ``entries`` has the columns of ``ENTRY``; the rows of one path are a sorted run. Captures
    of one URL are split between tasks where there are many of them.
    """
    count = entries.count()
    ranges = -(-count // RANGE_CAPTURES)
    bounds = []
    if ranges > 1:
        sample = sorted(tuple(row) for row in entries.select(*KEY).sample(min(1.0, SAMPLED_KEYS * ranges / count), seed=1).toLocalIterator())
        bounds = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []
    pieces = entries.mapInArrow(_pieces(bounds), f"range int, entries array<struct<{ENTRY}>>")
    return pieces.repartitionByRange("range").sortWithinPartitions("range").mapInArrow(_merge, ENTRY)


def write_archives(pages: DataFrame, folder: str, captured: Column, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Write each page as a WARC record to ``folder`` and return the index of all captures in order.

    ``captured`` gives the time in Unix seconds. Of pages with equal payloads of at least
    ``MIN_REVISIT_BYTES`` bytes, the one with the largest id holds the payload, and the others
    are revisits of it; rows that repeat the largest id hold it each, and if none of them has an
    id, all do. A NULL payload is stored as an empty one. Pages without a URL sort first. No row is
    dropped. ``folder`` must be reachable from every executor.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), captured.cast("long").alias("captured"),
                        F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).cast("long").alias("size"),
                        F.col(payload_col).cast("string").alias("payload"))
    large = F.col("size") >= MIN_REVISIT_BYTES
    first = rows.filter(large).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).filter("n > 1")
    rows = rows.join(materialize(first.drop("n"), "originals"), "digest", "left")
    again = large & F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    rows = rows.withColumn("refers_to", F.when(again, F.col("original"))).withColumn("payload", F.when(~again, F.col("payload")))
    return materialize(merge_index(materialize(rows.drop("original").mapInArrow(_write(folder), ENTRY), "index-runs")), "index")


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda text: int(text[13:-1]) if text and text != "<urn:capture:>" else None
    path, file = None, None
    for batch in batches:
        rows = []
        for entry in batch.to_pylist():
            if entry["path"] != path:
                path = entry["path"]
                system, name = file_system(path)
                file = system.open_input_file(name)
            fields, size, payload = parse(file.read_at(entry["length"], entry["offset"]))
            digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
            if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                raise ValueError(f"damaged record at {entry['offset']} in {path}")
            rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size, digest, kind, number(fields.get("WARC-Refers-To"))))
        if rows:
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                             names=["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(index: DataFrame) -> DataFrame:
    """``id, url, payload_bytes, payload_digest, record_type, refers_to`` of every capture in the index, from its archive.

    Size and SHA-1 are those of the whole payload, which is checked where it is stored. Each
    archive is read from front to back.
    """
    placed = index.select("path", "offset", "length").repartitionByRange("path", "offset").sortWithinPartitions("path", "offset")
    return placed.mapInArrow(_read, "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages below the checkpoint folder and read them back. Their ids, which rise, stand in for times."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    index = write_archives(pages, fresh_checkpoint_path(spark, "archives"), captured=F.col("page_id"))
    return read_archives(index).withColumnRenamed("id", "page_id").drop("url")
