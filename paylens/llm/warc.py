"""Web pages as WARC archives: sorted shards, deduplicated payloads, atomic commit.

Shard boundaries come from a hash-chosen sample of page ids, so the same pages
always give the same files. Each task sorts its shard and starts a new file
when the compressed size reaches a limit. Files are written under temporary
names; only those of successful tasks, listed in a manifest, are renamed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.storage import written

FILE_BYTES = 1 << 30
SHARD_ROWS = 200_000
SAMPLES_PER_SHARD = 50
DATE = "2024-01-01T00:00:00Z"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id, url: str | None, payload: bytes, digest: str, first, ordinal: int) -> bytes:
    """One WARC record; a revisit, without the payload, when ``first`` names the page that has it."""
    http = _HTTP % len(payload)
    block = http if first is not None else http + payload
    name = "" if page_id is None else page_id
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{name}:{digest}:{ordinal}>", f"WARC-Date: {DATE}",
             f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else 'about:blank'}",
             "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{_digest(block)}",
             f"Content-Length: {len(block)}"]
    if first is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{first}:{digest}:0>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _shard(pages: DataFrame):
    """The shard of a page id: how many boundaries lie at or below it. The boundaries are sample quantiles."""
    total = pages.count()
    shards = -(-total // SHARD_ROWS) or 1
    if shards == 1:
        return F.lit(0)
    every = max(total // (shards * SAMPLES_PER_SHARD), 1)
    sample = sorted(row[0] for row in pages.filter(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)
                    .select("page_id").distinct().collect())
    bounds = sorted({sample[len(sample) * i // shards] for i in range(1, shards)}) if sample else []
    ids = F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>")
    return F.size(F.filter(ids, lambda b: b <= F.col("page_id")))


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record per page below ``folder`` and return the manifest: file, records and bytes.

    Of the pages with equal payloads the one with the smallest id holds the
    payload and the others refer to it; null html is an empty payload. Rows that
    repeat both are revisits of their own id, and a page without an id refers to
    a copy with one if there is any.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    digests = written(pages.select("page_id", F.sha1(html).alias("digest")), "warc")
    copies = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("rows")) \
        .filter("rows > 1 and first is not null")
    # What a page refers to travels as a row of its own, sorted before the page: the payloads move once.
    notes = digests.join(copies, "digest").select("page_id", "digest", F.lit(0).alias("kind"), "first").distinct()
    rows = pages.select("page_id", F.sha1(html).alias("digest"), F.lit(1).alias("kind"),
                        F.lit(None).cast("long").alias("first"), "url", html.alias("payload"))
    records = notes.unionByName(rows, allowMissingColumns=True).withColumn("shard", _shard(pages))

    def write(batches):
        system, root = _open(folder)
        system.create_dir(f"{root}/_temporary")
        out, state = None, {"shard": None, "part": 0}
        note, ordinal, before = None, 0, None

        def close():
            out["file"].close()
            return pa.RecordBatch.from_pylist([{k: out[k] for k in ("temporary", "file_name", "records", "bytes")}])

        for batch in batches:
            for row in (r for i in range(0, len(batch), 100) for r in batch.slice(i, 100).to_pylist()):
                key = row["page_id"], row["digest"]
                if row["kind"] == 0:
                    note = (key, row["first"])
                    continue
                ordinal = ordinal + 1 if key == before else 0
                before = key
                first = note[1] if note and note[0] == key else None
                if first == row["page_id"] and ordinal == 0:
                    first = None
                if out and (row["shard"] != state["shard"] or out["bytes"] >= file_bytes):
                    yield close()
                    out = None
                if out is None:
                    state = {"shard": row["shard"], "part": state["part"] + 1 if row["shard"] == state["shard"] else 0}
                    temporary = f"_temporary/{uuid.uuid4().hex}"
                    out = {"file": system.open_output_stream(f"{root}/{temporary}", compression=None),
                           "temporary": temporary, "records": 0, "bytes": 0,
                           "file_name": f"pages-{state['shard']:05d}-{state['part']:05d}.warc.gz"}
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                member = gzip.compress(record(row["page_id"], row["url"], row["payload"], digest, first, ordinal),
                                       compresslevel=6, mtime=0)
                out["file"].write(member)
                out["records"] += 1
                out["bytes"] += len(member)
        if out:
            yield close()

    def commit(batches):
        system, root = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                source, target = f"{root}/{row['temporary']}", f"{root}/{row['file_name']}"
                if system.get_file_info(source).type != fs.FileType.NotFound:
                    system.move(source, target)
            yield batch.select(["file_name", "records", "bytes"])

    manifest = records.repartition("shard").sortWithinPartitions("shard", "page_id", "digest", "kind", "url") \
        .mapInArrow(write, "temporary string, file_name string, records long, bytes long")
    return written(written(manifest, "warc").mapInArrow(commit, "file_name string, records long, bytes long"), "warc")


def _records(stream: io.BufferedIOBase):
    """Yield the header and the block of every record of an archive."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        header = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, value = line.decode().split(": ", 1)
            header[name] = value
        block = stream.read(int(header["Content-Length"]))
        if header["WARC-Block-Digest"] != f"sha1:{_digest(block)}" or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged record {header['WARC-Record-ID']}")
        yield header, block


def read_archives(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """A row per record: page, payload size and digest, type, the page it refers to, and the payload (revisit: null)."""
    def read(batches):
        system, root = _open(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with system.open_input_stream(f"{root}/{name}", compression=None) as file, gzip.open(file) as stream:
                    for header, block in _records(stream):
                        page = header["WARC-Record-ID"].split(":")[2]
                        http, payload = block.split(b"\r\n\r\n", 1)
                        refers = header.get("WARC-Refers-To")
                        rows.append({
                            "page_id": int(page) if page else None,
                            "payload_bytes": int(http.rsplit(b": ", 1)[1]),
                            "payload_digest": header["WARC-Payload-Digest"].removeprefix("sha1:"),
                            "record_type": header["WARC-Type"],
                            "refers_to": int(refers.split(":")[2]) if refers else None,
                            "url": header["WARC-Target-URI"], "payload": None if refers else payload})
                        if len(rows) == 200:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                        ("payload", pa.binary())])
    files = manifest.select("file_name")
    return files.repartition(max(files.count(), 1), "file_name").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "url string, payload binary")
