"""Web pages as WARC archives with a two-level capture index.

Archives hold one gzip member per record. The index sorts captures by URL key (host
reversed) and page id into shards of compressed blocks; each shard ends with a sparse
directory that has the first key of every block. A lookup searches the list of
shards, then a directory, and reads one block; records are then read by byte range.

Executors read and write files with ``pyarrow.fs``, so ``folder`` may be a path or
URI of any file system known to it, and must be shared between executors.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.common import saved

CAPTURES = "page_id long, url_key string, file string, offset long, length long"
RECORDS = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"


def url_key(url: str | None) -> str:
    """``http://a.example.com:80/x?y#z`` becomes ``com,example,a)/x?y``; a missing URL has an empty key."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return re.sub(r"\s", "%20", url)
    tail = (f":{port}" if port not in (None, 80, 443) else "") + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return re.sub(r"\s", "%20", ",".join(reversed(host.split("."))) + tail)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` (SHA-1 in hex) and ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest
    id keeps the payload and the others refer to it. A null page has an empty payload.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    holders = (rows.where(F.octet_length("payload") >= least_bytes)
               .groupBy("digest").agg(F.max("page_id").alias("holder")))
    return rows.join(holders, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to"))


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record. A revisit keeps the HTTP header, with the length of the full payload, and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_ID}{page_id}>",
            "WARC-Date": date, "WARC-Target-URI": target,
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{_ID}{refers_to}>"}
        payload = b""
    head["Content-Length"] = str(len(http) + len(payload))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http + payload + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[int, str, int | None, int, str, bytes]:
    """Page id, type, page referred to, length and SHA-1 of the full payload, and the stored payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    number = lambda name: int(fields[name].strip("<>").removeprefix(_ID)) if name in fields else None
    if fields["WARC-Type"] == "response" and (len(payload) != length or hashlib.sha1(payload).hexdigest() != stated):
        raise ValueError(f"damaged record of page {number('WARC-Record-ID')}")
    return number("WARC-Record-ID"), fields["WARC-Type"], number("WARC-Refers-To"), length, stated, payload


def write_archives(marked: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write rows of ``mark_revisits`` as archives and return where each capture lies.

    Each task writes one archive under a new name. Only archives of tasks that
    succeeded appear in the result, so a repeated task does no harm.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)
        store.create_dir(path, recursive=True)
        name, out, offset = f"{path}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for r in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                out = out or store.open_output_stream(name, compression=None)
                packer = zlib.compressobj(4, wbits=31)
                member = packer.compress(warc_record(*r, date)) + packer.flush()
                out.write(member)
                rows.append((r[0], url_key(r[1]), name, offset, len(member)))
                offset += len(member)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["page_id", "url_key", "file", "offset", "length"])
        if out:
            out.close()

    return saved(marked.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, CAPTURES))


def write_index(captures: DataFrame, folder: str, block_lines: int = 1000) -> list[tuple]:
    """Write the index of the given captures; returns its shards in key order, at most one for each shuffle partition."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)
        store.create_dir(path, recursive=True)
        name, out, lines, directory, offset = f"{path}/{uuid.uuid4().hex}.index", None, [], [], 0

        def close_block() -> None:
            nonlocal out, lines, offset
            out = out or store.open_output_stream(name, compression=None)
            block = zlib.compress(json.dumps(lines).encode())
            out.write(block)
            directory.append([lines[0][0], lines[0][1], offset, len(block)])
            offset, lines = offset + len(block), []

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("url_key", "page_id", "file", "offset", "length"))):
                lines.append(row)
                if len(lines) == block_lines:
                    close_block()
        if lines:
            close_block()
        if out:
            tail = zlib.compress(json.dumps(directory).encode())
            out.write(tail)
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*directory[0][:2], name, offset, len(tail))],
                                             ["url_key", "page_id", "file", "offset", "length"])

    shards = (captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
              .mapInArrow(write, "url_key string, page_id long, file string, offset long, length long"))
    return sorted(tuple(r) for r in shards.collect())


def find_captures(wanted: DataFrame, shards: list[tuple], folder: str) -> DataFrame:
    """Where the captures with the given ``url_key`` and ``page_id`` lie; those that the index lacks are left out.

    Requests are sorted like the index, so each task reads each block once.
    """
    keys = [s[:2] for s in shards]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _file_system(folder)

        def load(file: str, offset: int, length: int) -> list:
            with store.open_input_file(file) as f:
                return json.loads(zlib.decompress(f.read_at(length, offset)))

        shard = place = -1
        directory, firsts, block = [], [], {}
        for batch in batches:
            rows = []
            for key in zip(batch.column("url_key").to_pylist(), batch.column("page_id").to_pylist()):
                s = bisect_right(keys, key) - 1
                if s < 0:
                    continue
                if s != shard:
                    shard, place, directory = s, -1, load(*shards[s][2:])
                    firsts = [tuple(d[:2]) for d in directory]
                p = bisect_right(firsts, key) - 1
                if p != place:
                    place, block = p, {(k, i): rest for k, i, *rest in load(shards[s][2], *directory[p][2:])}
                if key in block:
                    rows.append((key[1], key[0], *block[key]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["page_id", "url_key", "file", "offset", "length"])

    return (wanted.select("url_key", "page_id").repartitionByRange("url_key", "page_id")
            .sortWithinPartitions("url_key", "page_id").mapInArrow(find, CAPTURES))


def read_captures(found: DataFrame, folder: str, with_payload: bool = False, most_bytes: int = 4 << 20) -> DataFrame:
    """The records at the given places, each archive read in order and neighbouring records in one range read."""
    names = [c.split()[0] for c in RECORDS.split(", ")] + ["payload"] * with_payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _file_system(folder)

        def records(ranges: list[tuple]) -> pa.RecordBatch:
            file, first = ranges[0][:2]
            with store.open_input_file(file) as f:
                data = f.read_at(ranges[-1][1] + ranges[-1][2] - first, first)
            rows = [read_record(zlib.decompress(data[o - first:o - first + n], wbits=31)) for _, o, n in ranges]
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)][:len(names)], names)

        waiting: list[tuple] = []
        for batch in batches:
            for at in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if waiting and (at[0] != waiting[0][0] or at[1] != waiting[-1][1] + waiting[-1][2]
                                or at[1] + at[2] - waiting[0][1] > most_bytes):
                    yield records(waiting)
                    waiting = []
                waiting.append(at)
        if waiting:
            yield records(waiting)

    return (found.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, RECORDS + ", payload binary" * with_payload))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive all pages, index them, then find and read every capture through the index.

    Returns one row of ``RECORDS`` per page. Null HTML is an empty payload, a null URL
    is archived as ``about:blank``; equal small pages are all responses; an empty
    table gives an empty one; other columns are ignored. Page ids must be unique.
    """
    captures = write_archives(mark_revisits(pages), f"{folder}/archives")
    shards = write_index(captures, f"{folder}/index")
    return read_captures(saved(find_captures(captures, shards, folder)), folder)
