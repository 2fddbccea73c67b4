"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

import hashlib
import random
import struct
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from sunwake.llm.corpus import stored
from sunwake.llm.kernels import archives
from sunwake.llm.queries import archived_pages
from sunwake.llm.warc import read_warc, resolve_revisits, write_warc
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, read_table_rows

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
COMMON_HTML = f"<html>{generate_text(1, 40)}</html>"
EDGE_CASE_PAGES = [
    (1, "http://a.example/", None),
    (2, "http://a.example/", ""),
    (3, None, "é" * 49 + "x"),
    (4, "", "é" * 49 + "x"),
    (6, "http://a.example/é", "é" * 50),
    (5, "http://a.example/a b\r\nPage-ID: 99", "é" * 50),
    (
        7,
        "http://a.example/7",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\nP*M\x18\0\0\0\0 😀",
    ),
    (8, "http://a.example/8", generate_text(2, 400_000)),
    *[(-9, "http://a.example/first", COMMON_HTML)] * 2,
    *[(10, "http://a.example/again", COMMON_HTML)] * 2,
    (None, "http://a.example/unnamed", COMMON_HTML),
    (2**62, "http://a.example/" + "x" * 9_000, "a" * 300_000),
]


def make_pages_table(pages) -> pa.Table:
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, page)) for page in pages], SCHEMA
    )
    for name in ("payload", "digest", "capture", "original", "uri", "block"):
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table


def brute_force(pages) -> list[tuple]:
    results = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 100 and page_id != original_id
        record_fields = ("revisit", original_id) if is_revisit else ("response", None)
        results.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    return results


def record_of(block: bytes) -> bytes:
    return (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )


def read_zstd_dictionary(archive: bytes) -> zstandard.ZstdCompressionDict:
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    return zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size]), zstandard.DICT_TYPE_FULLDICT
    )


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
def test_records_match_brute_force(spark, sample_dir, tmp_path, kind):
    sample_pages = [
        tuple(page.values()) for page in read_table_rows(sample_dir, "pages")
    ]
    pages = {"sample": sample_pages, "odd": EDGE_CASE_PAGES, "empty": []}[kind]
    pq.write_table(make_pages_table(pages), tmp_path / "pages.parquet")
    assert_same_rows(
        [row[:5] for row in archived_pages(spark, str(tmp_path)).collect()],
        brute_force(pages),
    )


def test_pages_round_trip_when_duplicates_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sunwake.operators.joins.MAX_BROADCAST_ROWS", 0)
    pages = [*EDGE_CASE_PAGES, (-9, "http://a.example/tied", COMMON_HTML)]
    write_warc(spark.createDataFrame(make_pages_table(pages)), f"{tmp_path}/crawl")
    rows = resolve_revisits(
        stored(read_warc(spark, f"{tmp_path}/crawl")), "payload"
    ).collect()
    expected = [(page_id, html or "") for page_id, _, html in pages]
    assert_same_rows([(row.page_id, row.payload.decode()) for row in rows], expected)
    urls = {row.page_id: row.url for row in rows}
    assert [urls[page_id] for page_id in (3, 4, 6)] == [
        "about:blank",
        "about:blank",
        "http://a.example/é",
    ]
    assert urls[5] == "http://a.example/a%20b%0D%0APage-ID:%2099"
    assert [row.record_type for row in rows if row.url.endswith("tied")] == ["revisit"]
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame(make_pages_table(pages)), f"{tmp_path}/crawl")


def test_standard_zstd_decoder_reads_each_record_from_its_frame_and_dictionary(
    spark, sample_dir, tmp_path
):
    pages = {
        page["page_id"]: page["html"].encode()
        for page in read_table_rows(sample_dir, "pages")
    }
    capture_time = datetime(2025, 6, 1, 12, tzinfo=UTC)
    write_warc(
        spark.read.parquet(f"{sample_dir}/pages.parquet"),
        f"{tmp_path}/crawl",
        capture_time,
        archive_bytes=400_000,
    )
    files = {
        path.name: path.read_bytes() for path in (tmp_path / "crawl").glob("*.warc.zst")
    }
    assert len(files) == 3
    size_without_dictionary = 0
    for row in read_warc(spark, f"{tmp_path}/crawl").collect():
        archive = files[Path(row.archive).name]
        frame = archive[row.offset : row.offset + row.length]
        dictionary = read_zstd_dictionary(archive)
        frame_params = zstandard.get_frame_parameters(frame)
        assert (
            frame_params.has_checksum
            and frame_params.dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-06-01T12:00:00Z")
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(pages[row.page_id]).hexdigest()}"
        )
        assert int(fields["Content-Length"]) == len(block) and block.endswith(
            b"\r\n\r\n" + pages.pop(row.page_id)
        )
        size_without_dictionary += len(zstandard.compress(record, 6))
    assert not pages and sum(map(len, files.values())) < 0.85 * size_without_dictionary


def test_failed_write_leaves_no_output_directory(spark, tmp_path):
    pages = spark.range(4).selectExpr("id AS page_id", "'u' AS url", "'page' AS html")
    with pytest.raises(Exception, match="level"):
        write_warc(pages, f"{tmp_path}/crawl", level=99)
    assert not list(tmp_path.iterdir())


@settings(deadline=None, max_examples=40)
@given(st.lists(st.binary(max_size=300), min_size=1, max_size=12))
def test_archive_round_trips_arbitrary_blocks(blocks):
    archive = (
        archives.compress([*map(record_of, blocks)], 4_096, 3)
        + archives.build_skippable_frame()
    )
    assert [block for *_, block in archives.split(memoryview(archive))] == blocks


def test_reads_third_party_multi_frame_records_without_dictionary():
    record = record_of(b"one\r\n\r\ntwo")
    frames = [
        zstandard.compress(part) for part in (record[:20], record[20:-6], record[-6:])
    ]
    ((start, end, _, block),) = archives.split(memoryview(b"".join(frames)))
    assert (start, end, block) == (0, sum(map(len, frames)), b"one\r\n\r\ntwo")


def test_reads_streaming_frames_without_content_size():
    blocks = [b"", b"short", generate_text(3, 60_000).encode()]
    dictionary = read_zstd_dictionary(
        archives.compress([*map(record_of, blocks)], 4_096, 3)
    )
    make_compressor = partial(
        zstandard.ZstdCompressor, write_content_size=False, write_checksum=True
    )
    archive = archives.build_skippable_frame(
        make_compressor().compress(dictionary.as_bytes()), 0x184D2A5D
    )
    archive += b"".join(
        make_compressor(dict_data=dictionary).compress(record_of(block))
        for block in blocks
    )
    assert [block for *_, block in archives.split(memoryview(archive))] == blocks
    with pytest.raises(zstandard.ZstdError, match="checksum"):
        list(archives.split(memoryview(archive[:-1] + bytes([archive[-1] ^ 1]))))


def test_dictionary_training_samples_cover_single_long_record_exactly_once(monkeypatch):
    block = generate_text(4, 400_000).encode()
    original_train = zstandard.train_dictionary
    training_samples = []

    def train_spy(
        size: int, samples: list[bytes], **kwargs
    ) -> zstandard.ZstdCompressionDict:
        training_samples.extend(samples)
        return original_train(size, samples, **kwargs)

    monkeypatch.setattr(zstandard, "train_dictionary", train_spy)
    archive = archives.compress([record_of(block)], 4_096, 3)
    assert sum(map(len, training_samples)) == len(record_of(block)) and b"".join(
        training_samples
    ) == record_of(block)
    assert [
        decoded_block for *_, decoded_block in archives.split(memoryview(archive))
    ] == [block]


def test_corrupt_archive_raises_error():
    archive = archives.compress(
        [record_of(random.Random(seed).randbytes(900)) for seed in range(9)], 4_096, 3
    )
    bit_flipped = archive[:-50] + bytes([archive[-50] ^ 1]) + archive[-49:]
    for corrupted in (
        archive[:-1],
        archive[:-500],
        archive[:20],
        bit_flipped,
        zstandard.compress(record_of(b"text")[:-1]),
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(archives.split(memoryview(corrupted)))
