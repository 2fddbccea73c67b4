"""Read and write web pages as dictionary-compressed WARC archives with deduplicated payloads.

Spark finds duplicates by digest and serializes the records. Each task then packs its records into archives of
bounded size (`kernels.archives`), so pages are shuffled only if the lookup table of duplicates is too big to broadcast.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sunwake.functions.sql import literal, named
from sunwake.llm.corpus import (
    Materializer,
    materialize_with_metrics,
    limit_arrow_batch_size,
    workspace,
)
from sunwake.llm.kernels import archives
from sunwake.operators.joins import broadcast_if_small, join_lookup
from sunwake.sources.folders import Folder

SUFFIX = ".warc.zst"
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 64 << 20
DICTIONARY_BYTES = 110 << 10
COMPRESSION_LEVEL = 6

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_NARROW_ROW_BYTES = 64


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
    level: int = COMPRESSION_LEVEL,
) -> None:
    """Atomically write one record per row of ``page_id``, ``url`` and ``html`` to the new directory ``path``.

    The payload is the UTF-8 HTML, never truncated; null is written as empty. Among pages with identical payloads of
    at least ``min_revisit_bytes``, the one with the smallest id is a ``response`` and the others are ``revisit``
    records that refer to it. Null ids sort last, ties are broken by the smallest URI, and duplicate rows produce
    identical records. Whitespace in a URL is percent-encoded, and a null or empty URL becomes ``about:blank``.
    Other columns are ignored, and empty input produces a directory with no archives.

    An archive is closed after the record that brings its uncompressed size to ``archive_bytes``. Records are
    timestamped with ``captured_at``, which defaults to the current time.
    """
    target = Folder(pages.sparkSession, path)
    if target.exists():
        raise FileExistsError(f"{target.path} exists already")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    build_archives = partial(
        archives.archived,
        archive_bytes=archive_bytes,
        dictionary_bytes=dictionary_bytes,
        level=level,
    )
    with workspace() as materialize, limit_arrow_batch_size(pages.sparkSession):
        records = _serialize_records(
            _with_original_capture(
                _build_captures(pages), min_revisit_bytes, materialize
            ),
            warc_date,
        )
        _write_files(records.mapInArrow(build_archives, "archive binary"), target)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all archives in a directory. Each archive must fit in a task's memory.

    The columns are ``page_id``, ``url``, ``captured_at``, ``record_type``, ``record_id``, a revisit's
    ``original_id``, the stored ``payload``, and the ``archive``, ``offset`` and ``length`` of the compressed record.
    """

    def extract_header(name: str) -> str:
        pattern = rf"(?i)\r\n{name}: *([^\r]*)"
        return f"nullif(regexp_extract(head, {literal(pattern)}), '')"

    files = spark.read.load(path, "binaryFile", pathGlobFilter=f"*{SUFFIX}").select(
        "path", "content"
    )
    return files.mapInArrow(archives.unarchived, archives.RECORD_SCHEMA).selectExpr(
        f"bigint({extract_header('Page-ID')}) AS page_id",
        f"{extract_header('WARC-Target-URI')} AS url",
        f"try_cast({extract_header('WARC-Date')} AS timestamp) AS captured_at",
        f"{extract_header('WARC-Type')} AS record_type",
        f"{extract_header('WARC-Record-ID')} AS record_id",
        f"{extract_header('WARC-Refers-To')} AS original_id",
        "payload",
        "archive",
        "offset",
        "length",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Return responses and revisits, giving each revisit its response's ``columns`` and ``page_id`` (as ``refers_to``).

    ``records`` is scanned more than once, so materialize it first, keeping only what is needed from the payload.
    """
    responses, revisits = (
        records.where(f"record_type = '{record_type}'")
        for record_type in ("response", "revisit")
    )
    originals = responses.select(
        *named(original_id="record_id", refers_to="page_id"), *columns
    )
    referenced = originals.join(
        revisits.select("original_id").distinct(), "original_id", "left_semi"
    )
    resolved = join_lookup(
        revisits.drop(*columns),
        referenced.dropDuplicates(["original_id"]),
        ["original_id"],
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _build_captures(pages: DataFrame) -> DataFrame:
    """Return each page's ``payload``, ``digest`` and ``capture``, a struct that identifies its record and sorts by precedence."""
    uri_expr = "coalesce(nullif(string(url), ''), 'about:blank')"
    for char in " \t\r\n":
        uri_expr = f"replace({uri_expr}, {literal(char)}, '%{ord(char):02X}')"
    normalized = pages.selectExpr(
        "bigint(page_id) AS page_id",
        f"{uri_expr} AS uri",
        "binary(nvl(string(html), '')) AS payload",
    )
    uuid_regex_args = literal("(.{8})(.{4}).(.{3}).(.{3})(.{12})"), literal(
        "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    record_id_expr = f"regexp_replace(md5(concat_ws(' ', digest, uri, page_id)), {', '.join(uuid_regex_args)})"
    capture_expr = f"struct(page_id IS NULL AS unnamed, page_id, uri, {record_id_expr} AS record_id) AS capture"
    return normalized.selectExpr("*", "sha2(payload, 256) AS digest").selectExpr(
        "payload", "digest", capture_expr
    )


def _with_original_capture(
    captures: DataFrame, min_revisit_bytes: int, materialize: Materializer
) -> DataFrame:
    """Add the ``original`` capture that a page revisits, or null if it is not a revisit."""
    by_digest = captures.where(f"length(payload) >= {min_revisit_bytes}").groupBy(
        "digest"
    )
    duplicates = (
        by_digest.agg(*named(original="min(capture)", copies="count(*)"))
        .where("copies > 1")
        .drop("copies")
    )
    row_bytes = "octet_length(concat(digest, original.uri, original.record_id))"
    originals, metrics = materialize_with_metrics(
        duplicates, materialize, size=f"sum({row_bytes})"
    )
    joined = captures.join(
        broadcast_if_small(originals, metrics["size"] // _NARROW_ROW_BYTES),
        "digest",
        "left",
    )
    return joined.selectExpr(
        "payload", "digest", "capture", "nullif(original, capture) AS original"
    )


def _serialize_records(captures: DataFrame, warc_date: str) -> DataFrame:
    """Serialize each capture as a binary WARC 1.1 ``record``, omitting headers with null values."""
    headers = {
        "WARC-Type": "nvl2(original, 'revisit', 'response')",
        "WARC-Record-ID": "capture.record_id",
        "WARC-Date": literal(warc_date),
        "WARC-Target-URI": "capture.uri",
        "WARC-Payload-Digest": "concat('sha256:', digest)",
        "WARC-Profile": f"nvl2(original, {literal(_REVISIT_PROFILE)}, null)",
        "WARC-Refers-To": "original.record_id",
        "WARC-Refers-To-Target-URI": "original.uri",
        "WARC-Refers-To-Date": f"nvl2(original, {literal(warc_date)}, null)",
        "Page-ID": "capture.page_id",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "length(block)",
    }
    header_lines = ", ".join(
        f"concat('{name}: ', {value})" for name, value in headers.items()
    )
    http_header = (
        f"binary(format_string({literal(_HTTP_HEADER_TEMPLATE)}, length(payload)))"
    )
    return captures.selectExpr(
        "*", f"concat({http_header}, nvl2(original, X'', payload)) AS block"
    ).selectExpr(
        rf"concat(binary(concat_ws('\r\n', 'WARC/1.1', {header_lines}, '\r\n')), block, binary('\r\n\r\n')) AS record"
    )


def _write_files(archives_df: DataFrame, target: Folder) -> None:
    """Write each ``archive`` to its own file, using Spark's commit protocol on any file system it supports.

    The text writer passes bytes through unchanged but appends a line separator to each row, so the separator is
    set to an empty skippable frame.
    """
    parent_path, _, name = target.path.rpartition("/")
    parent = Folder(target.spark, parent_path)
    with parent.filling(name) as staging_name:
        writer = archives_df.selectExpr("string(archive)").write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(
            parent.child(staging_name),
            compression="none",
            lineSep=archives.build_skippable_frame().decode(),
        )
        parent.change_suffixes(staging_name, ".txt", SUFFIX)
