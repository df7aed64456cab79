"""Web archives (WARC) with one Zstandard frame per record and a shared dictionary.

Each task writes one archive.  It trains a dictionary on its first records, puts
it into a leading skippable frame and compresses every record by itself, so that
a reader can start at any record.  Repeated payloads are stored once; other
records with the same payload only refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibitz.llm.texts import column

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES, SAMPLE_BYTES, SAMPLE_RECORD_BYTES, MIN_SAMPLES = 64 << 10, 4 << 20, 256 << 10, 8
MIN_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"


def payload_roles(pages: DataFrame, page_id: str = "page_id", payload: str = "html",
                  min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``payload`` (UTF-8 bytes), ``digest`` (SHA-1, hex) and ``refers_to``.

    Of the pages with equal payloads of at least ``min_bytes``, that with the
    largest id holds the payload (``refers_to`` is null); the others refer to it.
    A null payload is empty.  Pages with a null id always hold their payload.
    """
    known = pages.withColumn("payload", F.coalesce(F.encode(column(payload), "UTF-8"), F.lit(b""))).withColumn(
        "digest", F.sha1("payload"))
    groups = (known.where((F.octet_length("payload") >= min_bytes) & column(page_id).isNotNull())
              .groupBy("digest")
              .agg(F.max(column(page_id)).alias("_holder"), F.min(column(page_id)).alias("_other"))
              .where("_other < _holder")
              # A key made after grouping has the groups dealt anew, so that the join can split a frequent payload.
              .select(F.xxhash64("digest").alias("_key"), F.col("digest").alias("_digest"), "_holder"))
    same = (F.xxhash64("digest") == F.col("_key")) & (F.col("digest") == F.col("_digest"))
    return known.join(groups, same, "left").withColumn(
        "refers_to", F.when(column(page_id) < F.col("_holder"), F.col("_holder"))).drop("_key", "_digest", "_holder")


def record_bytes(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, but no payload."""
    revisit = refers_to is not None
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    target = "".join(c for c in (url or "") if c not in "\r\n")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: {record_urn(page_id)}", f"WARC-Date: {DATE}", f"WARC-Target-URI: {target}",
             "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_urn(refers_to)}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def record_urn(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def urn_page(urn: str) -> str | None:
    return urn.removeprefix("<urn:page:").removesuffix(">") or None


def compressor(samples: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Leading frame with a dictionary trained on the samples; no frame if they are too few to learn from."""
    if len(samples) >= MIN_SAMPLES:
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
            data = trained.as_bytes()
            return struct.pack("<II", DICTIONARY_FRAME, len(data)) + data, zstandard.ZstdCompressor(
                dict_data=trained, write_content_size=True)
        except zstandard.ZstdError:
            pass
    return b"", zstandard.ZstdCompressor(write_content_size=True)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or as a plain path."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def write_archives(roles: DataFrame, folder: str, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Write the pages of :func:`payload_roles` as archives below ``folder``; returns one row per archive.

    The rows (path, records) are made by writing: store them before they are
    read twice.  ``folder`` is a path or URI in storage that all executors share.
    A repeated task writes a new file, and only files of returned rows count.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.warc.zst"
        waiting, size, count, squeeze = [], 0, 0, None
        with system.open_output_stream(path, compression=None) as out:
            def start():
                header, made = compressor([r for r in waiting if len(r) <= SAMPLE_RECORD_BYTES])
                out.write(header)
                for record in waiting:
                    out.write(made.compress(record))
                waiting.clear()
                return made

            for batch in batches:
                for row in batch.itertuples(index=False):
                    record = record_bytes(None if pd.isna(row.page_id) else row.page_id, row.url, row.payload,
                                          row.digest, None if pd.isna(row.refers_to) else row.refers_to)
                    count += 1
                    if squeeze:
                        out.write(squeeze.compress(record))
                        continue
                    waiting.append(record)
                    size += len(record)
                    if size >= SAMPLE_BYTES:
                        squeeze = start()
            if not squeeze:
                start()
        if count:
            yield pd.DataFrame({"path": [os.path.basename(path)], "records": [count]})

    return roles.select(column(page_id).cast("string").alias("page_id"), column(url).cast("string").alias("url"),
                        "payload", "digest", F.col("refers_to").cast("string")).mapInPandas(
        write, "path string, records long")


def frames(stream) -> Iterator[bytes]:
    """Decompressed records of one archive, read piece by piece."""
    head = stream.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<I", head[4:])[0]))
        head = b""
    context = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    rest = head
    while True:
        one, parts = context.decompressobj(), []
        while not one.eof:
            rest = rest or stream.read(1 << 20)
            if not rest:
                if any(parts):
                    raise ValueError("the archive ends inside a record")
                return
            parts.append(one.decompress(rest))
            rest = one.unused_data if one.eof else b""
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Fields of one record; the payload's digest is computed anew where the record holds it."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    noted = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    response = fields["WARC-Type"] == "response"
    digest = hashlib.sha1(payload).hexdigest() if response else noted
    if digest != noted:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {"page_id": urn_page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "payload_bytes": len(payload) if response else int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": urn_page(fields["WARC-Refers-To"]) if not response else None,
            "payload": payload if response else None}


def read_archives(spark: SparkSession, folder: str, archives: DataFrame, payload: bool = True) -> DataFrame:
    """Records of the listed archives (column path, relative to ``folder``), one task per few archives.

    Columns: page_id (string), url, payload_bytes, payload_digest, record_type,
    refers_to (string) and, if asked for, payload (null for revisits).
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * payload]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = file_system(folder)
        for batch in batches:
            for name in batch["path"]:
                with system.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rows, size = [], 0
                    for record in frames(stream):
                        rows.append(parse_record(record))
                        size += len(record) if payload else 100
                        if size > 8 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=names)

    schema = ("page_id string, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to string" + ", payload binary" * payload)
    return archives.select("path").mapInPandas(read, schema)
