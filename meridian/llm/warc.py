"""Web archives of Zstandard frames: written by Spark with one frame a record, and read back with every record checked.

A file begins with its compression dictionary in a skippable frame.  Each record follows
as a frame of its own, so a reader can take any record without those before it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.frames import settled, ship_package

FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
# An empty skippable frame.  All its bytes are ASCII, so Spark's text writer can end each record with it.
GAP = "P*M\x18\0\0\0\0"
# Payloads shorter than this are stored again rather than referred to.
LEAST_SHARED = 100
ARCHIVE_BYTES = 64 << 20
DICTIONARY_BYTES = 64 << 10
# The dictionary is trained on so many pages at most, and so many bytes of each.
SAMPLE_PAGES, SAMPLE_BYTES = 500, 16 << 10
RECORD_ID = "<urn:record:{}>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "application/http; msgtype=response"
# Payload bytes that a reading task hands on together.
BATCH_BYTES = 16 << 20


class Damaged(ValueError):
    """A record or frame that breaks the format."""


def record(kind: str, record_id: str, date: str, block: bytes, **fields: str | None) -> bytes:
    """One record; field names are given with underscores, and null ones are left out."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {date}",
             *[f"{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None], f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def trained_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for pages like the samples, or none if these are too few or too short for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def dictionary_frame(dictionary: bytes) -> bytes:
    packed = zstandard.compress(dictionary)
    return DICTIONARY_MAGIC + len(packed).to_bytes(4, "little") + packed


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   archive_bytes: int = ARCHIVE_BYTES) -> str:
    """Write every page as a record into archives of about ``archive_bytes`` of payload each, in the new folder ``path``.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the
    smallest id is a ``response``; the others are ``revisit`` records that name it and hold
    no payload.  Null payloads are empty.  Pages without an id are stored whole under a
    random one, rows that repeat the smallest id are all stored whole, and an empty table
    gives an empty folder.  Spark's committer moves finished files into place, so a lost
    executor leaves no half-written one.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col(f"`{payload_col}`").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    keys = settled(rows.select("id", "digest", F.length("payload").cast("long").alias("bytes")))
    archives = max(1, -(-(keys.agg(F.sum("bytes")).first()[0] or 0) // archive_bytes))
    shared = keys.where((F.col("bytes") >= LEAST_SHARED) & F.col("id").isNotNull())
    first = shared.groupBy("digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last")).where("refers_to < last").drop("last")
    revisits = shared.join(first, "digest").where("id > refers_to").select("id", "digest", "refers_to").distinct()
    dictionary = trained_dictionary([bytes(r[0]) for r in rows.where("length(payload) > 0").select(F.substring("payload", 1, SAMPLE_BYTES))
                                     .limit(SAMPLE_PAGES).collect()])
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(dict_data=known, write_checksum=True)
        about = record("warcinfo", f"<urn:uuid:{uuid.uuid4()}>", date, b"format: WARC File Format 1.1\r\n", Content_Type="application/warc-fields")
        lead = ([dictionary_frame(dictionary)] if dictionary else []) + [packer.compress(about)]
        for batch in batches:
            done = []
            for name, url, payload, digest, refers_to in zip(batch["name"], batch["url"], batch["payload"], batch["digest"], batch["refers_to"]):
                head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                fields = {"WARC_Target_URI": url and re.sub(r"\s", "%20", url), "WARC_Payload_Digest": f"sha256:{digest}", "Content_Type": HTTP}
                record_id = RECORD_ID.format(name) if name else f"<urn:uuid:{uuid.uuid4()}>"
                if refers_to:
                    whole = record("revisit", record_id, date, head, WARC_Profile=SAME_PAYLOAD, WARC_Refers_To=RECORD_ID.format(refers_to), **fields)
                else:
                    whole = record("response", record_id, date, head + payload, **fields)
                done.append(packer.compress(whole))
            yield pd.DataFrame({"frame": lead + done})
            lead = []

    dealt = rows.repartition(archives, "id", "digest").join(revisits.repartition(archives, "id", "digest"), ["id", "digest"], "left")
    # Ids travel as text, because pandas would turn whole numbers with nulls into inexact ones.
    packed = dealt.select(F.col("id").cast("string").alias("name"), "url", "payload", "digest", F.col("refers_to").cast("string").alias("refers_to"))
    (packed.mapInPandas(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", GAP).option("compression", "none").option("maxRecordsPerFile", 0).text(path))
    return path


def frames_of(data: bytes) -> Iterator[tuple[int, bytes]]:
    """The frames of a file with their places, without decoding them."""
    at = 0
    while at < len(data):
        start, magic = at, data[at:at + 4]
        if magic[1:] == DICTIONARY_MAGIC[1:] and magic[0] >> 4 == 5:
            at += 8 + int.from_bytes(data[at + 4:at + 8], "little")
        elif magic == FRAME_MAGIC:
            head = data[at:at + 18]
            at += zstandard.frame_header_size(head)
            last = False
            while not last and at < len(data):
                block = int.from_bytes(data[at:at + 3], "little")
                last = bool(block & 1)
                at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)  # one byte stands for a block that repeats it
            at += 4 * zstandard.get_frame_parameters(head).has_checksum
        else:
            raise Damaged(f"no frame at byte {start}")
        if at > len(data):
            raise Damaged(f"frame at byte {start} is cut off")
        yield start, data[start:at]


def parsed_fields(head: bytes) -> tuple[str, dict[str, str]]:
    """First line, and the named fields with names in lower case."""
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = dict(line.split(":", 1) for line in lines if ":" in line)
    return first, {name.strip().lower(): value.strip() for name, value in fields.items()}


def parsed_record(data: bytes) -> dict:
    """Fields and payload of one record; raises ``Damaged`` if a header, length or digest is wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, fields = parsed_fields(head)
    if not found or not version.startswith("WARC/1."):
        raise Damaged("no record header")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise Damaged(f"without {', '.join(sorted(missing))}")
    length = fields["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise Damaged(f"Content-Length {length} is not the length of the block")
    payload, size = rest[:-4], len(rest) - 4
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        size = len(payload)
        if fields["warc-type"] == "revisit":
            size = int(parsed_fields(head)[1].get("content-length", 0))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    if digest and fields["warc-type"] != "revisit" and re.fullmatch("[0-9a-f]{64}", digest) and hashlib.sha256(payload).hexdigest() != digest:
        raise Damaged("payload differs from its digest")
    return {"record_type": fields["warc-type"], "record_id": fields["warc-record-id"], "date": fields["warc-date"], "url": fields.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": digest, "refers_to": fields.get("warc-refers-to"), "payload": payload}


RECORD = ("archive string, position long, record_type string, record_id string, date string, url string, payload_bytes long, "
          "payload_digest string, refers_to string, payload binary, problem string")


def records_of(archive: str, data: bytes) -> Iterator[dict]:
    """The records of one archive; what breaks the format gives a row that tells the problem."""
    unpacker, position = zstandard.ZstdDecompressor(), 0
    try:
        for position, frame in frames_of(data):
            if frame[:4] == DICTIONARY_MAGIC and position == 0:
                dictionary = frame[8:]
                if dictionary[:4] == FRAME_MAGIC:
                    dictionary = unpacker.decompressobj().decompress(dictionary)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            elif frame[:4] == FRAME_MAGIC:
                try:
                    yield {"archive": archive, "position": position, **parsed_record(unpacker.decompressobj().decompress(frame))}
                except (Damaged, zstandard.ZstdError) as error:
                    yield {"archive": archive, "position": position, "problem": str(error)}
    except (Damaged, zstandard.ZstdError) as error:
        yield {"archive": archive, "position": position, "problem": str(error)}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all records of the archives at ``path`` (a folder, file or pattern), with or without their payloads.

    Returns ``archive``, ``position`` (first byte of the record's frame), ``record_type``,
    ``record_id``, ``date``, ``url``, ``payload_bytes``, ``payload_digest`` (SHA-256 as
    lower-case hex, where the record states one), ``refers_to`` and ``payload``.  A revisit has the
    size of the payload it stands for.  Headers, lengths and digests are checked; where one is wrong, ``problem``
    says so and only the place is given.  After damage between frames the rest of
    that file is not read.  Archives may have up to 2 GB each, which is what Spark holds in a row.
    """
    ship_package(spark)
    columns = [field.split()[0] for field in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for batch in batches:
            for archive, data in zip(batch["path"], batch["content"]):
                for found in records_of(archive, data):
                    if not payloads:
                        found["payload"] = None
                    rows.append([found.get(name) for name in columns])
                    held += 200 + len(found.get("payload") or b"")
                    if held > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns, dtype=object)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(read, RECORD)
