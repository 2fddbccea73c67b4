"""Detect and redact credentials, including those that are recognizable only from nearby related parts.

Detectors match the parts of a credential: identifiers, secrets and endpoints. A strong part is always reported.
A weak part, such as forty base64 characters or a user name, is reported only when an interval join finds a
complementary part nearby in the same scope: a secret requires an identifier or an endpoint, and vice versa.
A scope is a paragraph or a section of a configuration file. Only positions are shuffled, never the secret values.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from sunwake.functions.sql import array, bind, literal, named, quoted
from sunwake.llm.corpus import (
    DOC_KEY,
    join_documents,
    stored,
    select_texts,
    with_row_struct,
)
from sunwake.operators.joins import broadcast_if_small

MAX_LINK_DISTANCE = 256


class Detector(NamedTuple):
    """A rule that finds the leftmost non-overlapping matches of the Java regex ``pattern``.

    The credential part is the capture ``group``, which must end the match. Matches whose part is shorter than
    ``min_length`` are dropped. ``cues`` is a substring prefilter: a text that contains none cannot match and is skipped.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    cues: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_BASE64 = "[A-Za-z0-9+/]"

BASIC_DETECTORS = (
    Detector(
        "assign",
        "secret",
        True,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        _ASSIGNMENT_OPERATORS,
        2,
        6,
    ),
    Detector("access", "identifier", True, "AKIA[A-Z0-9]{16,}", ("AKIA",)),
    Detector("hex", "secret", True, "[0-9a-f]{24,}"),
)
DETECTORS = (
    *BASIC_DETECTORS,
    Detector(
        "opaque",
        "secret",
        False,
        rf"(?<!{_BASE64})(?={_BASE64}{{32}})(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])"
        rf"{_BASE64}++={{0,2}}",
    ),
    Detector(
        "passphrase",
        "secret",
        False,
        rf"(?i)(?<![a-z])(?:pwd|pass(?:word|wd)?){_ASSIGNMENT_PATTERN}([^\s\"',;]+)",
        _ASSIGNMENT_OPERATORS,
        1,
        3,
    ),
    Detector(
        "url_password", "secret", False, r"://[^\s:/@]*+:([^\s/@]++)(?=@)", ("://",), 1
    ),
    Detector("session", "identifier", False, "ASIA[A-Z0-9]{16}(?![A-Z0-9])", ("ASIA",)),
    Detector(
        "account",
        "identifier",
        False,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|uid|login|(?:user|client|account|app|key)[_ ]?id){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        _ASSIGNMENT_OPERATORS,
        1,
        2,
    ),
    Detector(
        "url", "endpoint", False, r"://(?:[^\s/@]*+@)?([\w.-]*\w(?::\d+)?)", ("://",), 1
    ),
    Detector(
        "host",
        "endpoint",
        False,
        rf"(?i)(?<![a-z])(?:host|server){_ASSIGNMENT_PATTERN}([\w.-]++(?::\d+)?)(?!://)",
        _ASSIGNMENT_OPERATORS,
        1,
        2,
    ),
)
_SCOPE_BREAK = Detector(
    "break", "break", False, r"\n[\x20\t\r]*+(?:\n\s*+|(?=\[[\w .-]++\]))", ("\n",)
)


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Return one row per finding: document key, ``kind``, detector ``rank``, ``start``, ``end`` and ``linked``.

    Positions are zero-based code point offsets with exclusive ends. Parts are linked if they are at most ``reach``
    characters apart. A weak part inside a strong one is not reported separately. Duplicate rows are reported once.
    With ``whole_matches``, a strong finding starts at the full regex match: at ``token=`` rather than at the value.
    """
    parts = stored(_find_scoped_parts(docs, detectors))
    candidates = join_documents(
        parts, _join_nearby_parts(parts, reach), "left", also=["rank", "start"]
    )
    findings = candidates.where("strong OR linked AND NOT covered")
    start_expr = "if(strong, match_start, start) AS start" if whole_matches else "start"
    return findings.selectExpr(
        *DOC_KEY, "kind", "rank", start_expr, "end", "linked IS TRUE AS linked"
    )


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id`` and its possibly empty ``findings``, sorted by start and then by detector."""
    findings_expr = "sort_array(collect_list(struct(start, rank, end, kind, linked)))"
    findings = find_secrets(docs, detectors, reach, whole_matches=whole_matches)
    findings_by_doc = findings.groupBy(*DOC_KEY).agg(*named(findings=findings_expr))
    scanned = join_documents(
        select_texts(docs).select(*DOC_KEY), findings_by_doc, "left"
    )
    return scanned.selectExpr("doc_id", "coalesce(findings, array()) AS findings")


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return all rows of ``docs`` with each contiguous run of findings replaced by ``mask``. Update ``n_chars`` if present."""
    preceding_window = f"PARTITION BY {', '.join(DOC_KEY)} ORDER BY start, rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    findings = stored(
        find_secrets(docs, detectors).selectExpr(
            "*", f"max(end) OVER ({preceding_window}) AS masked_to"
        )
    )
    gap_expr = "if(masked_to >= start, null, struct(coalesce(masked_to, 0) AS start, start AS end))"
    edits = findings.groupBy(*DOC_KEY).agg(
        *named(gaps=f"sort_array(collect_list({gap_expr}))", rest="max(end)")
    )
    unmasked_expr = _extract_spans_sql(
        "row.text",
        "array_append(gaps, struct(rest AS start, bigint(length(row.text)) AS end))",
    )
    redacted = join_documents(
        with_row_struct(docs), broadcast_if_small(edits, findings.count()), "left"
    ).selectExpr(
        "row",
        f"if(gaps IS NULL, null, array_join({unmasked_expr}, {literal(mask)})) AS redacted",
    )
    overrides = {
        "text": "coalesce(redacted, row.text)",
        "n_chars": "coalesce(length(redacted), row.n_chars)",
    }
    return redacted.select(
        *named(
            **{
                name: overrides.get(name, f"row.{quoted(name)}")
                for name in docs.columns
            }
        )
    )


def _extract_spans_sql(text: str, spans: str) -> str:
    """Build a SQL expression that extracts the substring of each span.

    ``substr`` scans a string from the start, which is quadratic for many spans; UTF-32 allows direct byte offsets.
    Each slice is prefixed with a byte order mark, since the decoder would otherwise strip one that belongs to the text.
    """
    slice_expr = "concat(X'0000FEFF', substr(wide, 4 * span.start + 1, 4 * (span.end - span.start)))"
    return bind(
        "wide",
        f"encode({text}, 'UTF-32')",
        f"transform({spans}, span -> decode({slice_expr}, 'UTF-32'))",
    )


def _find_scoped_parts(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every credential part with its position and ``scope``, the number of scope breaks before it."""
    matches_expr = f"flatten({array(_matches_sql(detector, rank) for rank, detector in enumerate(detectors))})"
    with_breaks_expr = bind(
        "found",
        matches_expr,
        f"if(size(found) > 1, concat(found, {_matches_sql(_SCOPE_BREAK, -1)}), found)",
    )
    matches = (
        select_texts(docs)
        .selectExpr(*DOC_KEY, f"inline({with_breaks_expr})")
        .distinct()
    )
    doc_window = f"PARTITION BY {', '.join(DOC_KEY)}"
    with_end = matches.repartition(*DOC_KEY).selectExpr(
        "*", f"sum(advance) OVER ({doc_window}, rank ORDER BY place) AS end"
    )
    position_exprs = ("end - match_size AS match_start", "end - size AS start", "end")
    with_positions = with_end.where("long_enough").selectExpr(
        *DOC_KEY, "kind", "role", "strong", "rank", *position_exprs
    )
    with_scope = with_positions.selectExpr(
        "*", f"count_if(role = 'break') OVER ({doc_window} ORDER BY start) AS scope"
    )
    return with_scope.where("role != 'break'")


def _matches_sql(detector: Detector, rank: int) -> str:
    """Build a SQL expression for a detector's matches. ``advance`` is a match's length plus that of the gap before it."""
    pattern = literal(detector.pattern)
    prefilter = (
        " OR ".join(f"contains(text, {literal(cue)})" for cue in detector.cues)
        or "true"
    )
    fields = {
        "kind": literal(detector.kind),
        "role": literal(detector.role),
        "strong": literal(detector.strong),
        "rank": rank,
        "place": "place",
        "advance": "length(cut.gaps[place]) + length(cut.matches[place])",
        "match_size": "length(cut.matches[place])",
        "size": "length(part)",
        "long_enough": f"length(part) >= {detector.min_length}",
    }
    match_struct = f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"
    split_expr = f"struct(split(text, {pattern}) AS gaps, regexp_extract_all(text, {pattern}, 0) AS matches)"
    parts_expr = f"transform(regexp_extract_all(text, {pattern}, {detector.group}), (part, place) -> {match_struct})"
    return f"if(({prefilter}) AND text RLIKE {pattern}, {bind('cut', split_expr, parts_expr)}, array())"


def _join_nearby_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Flag each part as ``linked`` if a complementary part is nearby, and ``covered`` if a strong part contains it.

    The interval join is implemented as an equi-join on the fixed-size bins that each part overlaps, so it stays
    linear even for documents with many parts.
    """
    bin_size = max(reach, 16)
    left = parts.selectExpr(
        "*",
        f"explode(sequence((start - {reach}) DIV {bin_size}, (end + {reach}) DIV {bin_size})) AS cell",
    )
    right = parts.selectExpr(
        *DOC_KEY,
        "scope",
        "struct(role, strong, start, end) AS other",
        f"explode(sequence(start DIV {bin_size}, end DIV {bin_size})) AS cell",
    )
    distance = "greatest(other.start - end, start - other.end)"
    pairs = join_documents(left, right, also=["scope", "cell"])
    return pairs.groupBy(*DOC_KEY, "rank", "start").agg(
        *named(
            linked=f"any((role = 'secret') != (other.role = 'secret') AND {distance} BETWEEN 0 AND {reach})",
            covered="any(other.strong AND other.start <= start AND end <= other.end)",
        )
    )
