"""Archives: written and read back, against plain Python, and with damage."""

import hashlib

import zstandard

from meridian.llm import warc
from meridian.llm.frames import run_folder

LONG = "<p>" + "some text, " * 40


def rows_of(pages, path, **options):
    frame = warc.read_archives(pages.sparkSession, warc.write_archives(pages, path, **options))
    return [r for r in frame.collect() if r["record_type"] != "warcinfo"]


def test_pages_come_back_whole(spark):
    # Invented pages; some are odd on purpose.
    pages = [(1, "http://a/1", LONG), (2, "http://a/2", "ü" * 50), (3, None, "ü" * 50), (4, "http://a/ 4\r\nX: y", "x" * 99), (5, "u", "x" * 99),
             (6, "u", None), (7, "u", ""), (8, "u", LONG), (0, "u", LONG), (9, "u", "P*M\x18\0\0\0\0\r\n\r\n" * 30), (None, "u", LONG),
             (10, "u", "word " * 400_000), (11, "u", "ü" * 50), (11, "v", "other")]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    for size in (1 << 26, 2000):
        got = rows_of(frame, run_folder(spark, "archives"), archive_bytes=size)
        assert len(got) == len(pages) and all(r["problem"] is None for r in got)
        stored = {(r["record_id"], r["payload_digest"]): r for r in got}
        for page, url, html in pages:
            payload = (html or "").encode()
            digest = hashlib.sha256(payload).hexdigest()
            name = f"<urn:record:{page}>" if page is not None else next(r["record_id"] for r in got if "uuid" in r["record_id"])
            record = stored[name, digest]
            first = min(p for p, _, other in pages if p is not None and (other or "") == (html or ""))
            again = page is not None and len(payload) >= 100 and page > first
            assert record["record_type"] == ("revisit" if again else "response") and record["payload_bytes"] == len(payload)
            assert record["refers_to"] == (f"<urn:record:{first}>" if again else None)
            assert bytes(record["payload"]) == (b"" if again else payload)
    assert rows_of(frame.where("false"), run_folder(spark, "archives")) == []


def test_other_programs_can_read_the_files(spark):
    pages = spark.createDataFrame([(i, "u", f"{i}{LONG}" * 20) for i in range(300)], "page_id long, url string, html string")
    path, responses = warc.write_archives(pages, run_folder(spark, "archives"), archive_bytes=1 << 20), 0
    for file in spark.read.format("binaryFile").load(path).collect():
        data = bytes(file["content"])
        assert data[:4] == warc.DICTIONARY_MAGIC
        end = 8 + int.from_bytes(data[4:8], "little")
        dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8:end]))
        whole = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(data[end:], read_across_frames=True).read()
        assert whole.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        responses += whole.count(b"WARC-Type: response")
    assert responses == 300


def test_damage_is_told_and_the_other_records_are_read():
    good = warc.record("resource", "<urn:a>", "2020-01-01T00:00:00Z", b"text")
    frame = zstandard.ZstdCompressor(write_content_size=False).compress
    for bad, problem in [(good[:-1], "Content-Length"), (good.replace(b"WARC/1.1", b"HTTP/1.1"), "header"), (good.replace(b"WARC-Date", b"Date"), "warc-date"),
                         (good.replace(b"Content-Length: 4", b"Content-Length: 5"), "Content-Length"), (b"", "header"),
                         (warc.record("resource", "<urn:b>", "2020", b"x", WARC_Payload_Digest="sha256:" + "0" * 64), "digest")]:
        found = list(warc.records_of("a", frame(good) + frame(bad) + frame(good)))
        assert [r.get("payload") for r in found] == [b"text", None, b"text"] and problem in found[1]["problem"]
    data = frame(good) + frame(good)
    assert [r.get("payload") for r in warc.records_of("a", data + b"junk")] == [b"text", b"text", None]
    assert "cut off" in list(warc.records_of("a", data[:-3]))[-1]["problem"]
    assert list(warc.records_of("a", b"")) == []
