"""Read and write Zstandard-compressed WARC archives (``.warc.zst``) as specified by the IIPC.

A leading skippable frame holds a compression dictionary, and each record is a separate frame that depends only on that
dictionary. This allows random access to records without storing their common headers and markup repeatedly.
"""

import re
import struct
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import zstandard

RECORD_SCHEMA = "archive string, offset long, length long, head string, payload binary"

# Magic numbers of skippable frames, and the one that identifies the dictionary frame.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER_BYTES = 8

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length:\s*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\ncontent-type:\s*application/http", re.IGNORECASE
)
_MIN_DICTIONARY_BYTES = 1 << 10
_RECORD_BYTES_PER_DICTIONARY_BYTE = 100
_MIN_SAMPLES = 8
_SAMPLE_BYTES = 128 << 10
_BATCH_BYTES = 4 << 20


def build_skippable_frame(
    content: bytes = b"", magic: int = _SKIPPABLE_MAGIC_RANGE[0]
) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def archived(
    batches: Iterable[pa.RecordBatch],
    archive_bytes: int,
    dictionary_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Compress ``record`` rows into ``archive`` rows, each holding about ``archive_bytes`` of uncompressed records."""
    records = (record for batch in batches for record in batch["record"].to_pylist())
    for archive_records in _batch_by_size(
        ((record, len(record)) for record in records), archive_bytes
    ):
        yield pa.record_batch(
            {"archive": [compress(archive_records, dictionary_bytes, level)]}
        )


def unarchived(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse rows of ``path`` and ``content`` into `RECORD_SCHEMA` batches. Payloads exclude any HTTP headers."""

    def iter_sized_rows() -> Iterator[tuple[dict, int]]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, end, header, block in split(
                    memoryview(content.as_buffer())
                ):
                    payload = (
                        block.partition(_BLANK_LINE)[2]
                        if _HTTP_CONTENT_TYPE_PATTERN.search(header)
                        else block
                    )
                    location = {
                        "archive": path,
                        "offset": offset,
                        "length": end - offset,
                    }
                    yield {
                        **location,
                        "head": header.decode(errors="replace"),
                        "payload": payload,
                    }, len(header) + len(block)

    return map(
        pa.RecordBatch.from_pylist, _batch_by_size(iter_sized_rows(), _BATCH_BYTES)
    )


def compress(records: Sequence[bytes], dictionary_bytes: int, level: int) -> bytes:
    """Compress records into an archive, with a dictionary trained on all of them and capped at 1% of their size.

    Training requires several samples. Long records are split into samples, so only short inputs need to be repeated.
    """
    dictionary_size = min(
        dictionary_bytes, sum(map(len, records)) // _RECORD_BYTES_PER_DICTIONARY_BYTE
    )
    samples = [
        record[start : start + _SAMPLE_BYTES]
        for record in records
        for start in range(0, len(record), _SAMPLE_BYTES)
    ]
    samples *= -(-_MIN_SAMPLES // len(samples))
    dictionary = zstandard.train_dictionary(
        max(dictionary_size, _MIN_DICTIONARY_BYTES),
        samples,
        k=_MIN_DICTIONARY_BYTES // 2,
        d=8,
        split_point=1.0,
        level=level,
    )
    compressed_dictionary = zstandard.ZstdCompressor(
        level=level, write_checksum=True
    ).compress(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )
    return b"".join(
        [
            build_skippable_frame(compressed_dictionary, _DICTIONARY_MAGIC),
            *map(compressor.compress, records),
        ]
    )


def split(archive: memoryview) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Yield each record's start and end offsets, WARC header and content block. Raise if the archive is corrupt."""
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    pending = b""
    for magic, offset, end in _iter_frames(archive):
        if magic == _DICTIONARY_MAGIC:
            dictionary_data = bytes(archive[offset + _SKIPPABLE_HEADER_BYTES : end])
            if dictionary_data.startswith(zstandard.FRAME_HEADER):
                dictionary_data = _decompress_frame(
                    dictionary_data, zstandard.ZstdDecompressor()
                )
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary_data)
            )
        elif magic not in _SKIPPABLE_MAGIC_RANGE:
            start = start if pending else offset
            pending += _decompress_frame(archive[offset:end], decompressor)
            header, _, body = pending.partition(_BLANK_LINE)
            if (length_match := _CONTENT_LENGTH_PATTERN.search(header)) and body[
                int(length_match[1]) :
            ] == _BLANK_LINE:
                yield start, end, header, body[: int(length_match[1])]
                pending = b""
    if pending:
        raise ValueError(
            f"the WARC record at byte {start} does not have the length that it states"
        )


def _decompress_frame(
    frame: bytes | memoryview, decompressor: zstandard.ZstdDecompressor
) -> bytes:
    """Decompress one frame. Streaming writers omit the content size, which the faster one-shot API requires."""
    has_content_size = zstandard.frame_content_size(frame) >= 0
    return (
        decompressor if has_content_size else decompressor.decompressobj()
    ).decompress(frame)


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, int, int]]:
    """Yield each frame's magic number, start offset and end offset, parsing only the headers."""

    def read_uint(size: int, offset: int) -> int:
        return int.from_bytes(archive[offset : offset + size], "little")

    end = 0
    while (start := end) < len(archive):
        if (magic := read_uint(4, start)) in _SKIPPABLE_MAGIC_RANGE:
            end += _SKIPPABLE_HEADER_BYTES + read_uint(4, start + 4)
        else:
            end = start + zstandard.frame_header_size(archive[start:])
            is_last = False
            while not is_last and end <= len(archive):
                block_size, flags = divmod(read_uint(3, end), 8)
                is_rle, is_last = flags >> 1 == 1, flags & 1
                end += 3 + (1 if is_rle else block_size)
            end += 4 * zstandard.get_frame_parameters(archive[start:]).has_checksum
        if end > len(archive):
            raise ValueError("the archive is cut off")
        yield magic, start, end


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], limit: int
) -> Iterator[list]:
    """Batch consecutive items until their total size reaches ``limit``. The yielded list is cleared and reused."""
    items, total = [], 0
    for item, size in sized_items:
        items.append(item)
        if (total := total + size) >= limit:
            yield items
            items.clear()
            total = 0
    if items:
        yield items
