import hashlib
import random
import re

from sunwake.llm.queries import secret_spans
from sunwake.llm.secrets import DETECTORS, find_secrets, redact_secrets
from tests.llm.corpora import frame, read_pairs, write_corpus
from tests.support import assert_same_rows

# These are fake test credentials and do not grant access to anything.
FAKE_ACCESS_KEY = "AKIA" + "TEST" * 4
FAKE_OPAQUE_TOKEN = "MadeUp4Tests" * 3 + "Only"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
SECRET_PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def assert_basic_findings(spark, corpus) -> None:
    expected = []
    for doc_id, text in read_pairs(corpus):
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == rank for span in spans)
            for rank in range(len(SECRET_PATTERNS))
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(
                    ",".join(span[2] for span in spans).encode()
                ).hexdigest(),
            )
        )
    rows = secret_spans(spark, corpus).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    for row in rows:
        basic_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        )
        assert hashlib.sha256(basic_spans.encode()).hexdigest() == row.base_sha256


def test_basic_findings_match_brute_force(spark, corpus):
    assert_basic_findings(spark, corpus)


def test_offsets_are_correct_with_overlaps_partial_matches_and_multibyte_characters(
    spark, tmp_path
):
    prefixes = ["token=", "API_KEY': '", "ſecret:", "passwd : "]
    fragments = [
        *prefixes,
        "abc",
        " ",
        "\n\n",
        "😀",
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        FAKE_HEX_TOKEN[:23],
    ]
    rng = random.Random(0)
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 20)))
        for doc_id in range(600)
    ]
    assert_basic_findings(
        spark,
        write_corpus(
            tmp_path, [*docs, (-1, f"{FAKE_HEX_TOKEN} user=ann " * 3_000)], {}
        ),
    )


def test_assignment_span_covers_full_match(spark, tmp_path):
    corpus = write_corpus(
        tmp_path, [(1, f'😀 Token = "{FAKE_HEX_TOKEN}" secret=short')], {}
    )
    assert secret_spans(spark, corpus).first().spans == "assign:2:43,hex:11:43"


def brute_force_findings(text: str, max_distance: int) -> list[tuple]:
    """Return the expected findings by comparing all pairs of detector matches."""
    scope_boundaries = [
        match.start()
        for match in re.finditer(r"\n[ \t\r]*(?:\n\s*|(?=\[[\w .-]+\]))", text)
    ]
    candidates = [
        (
            detector,
            *match.span(detector.group),
            sum(
                boundary <= match.start(detector.group) for boundary in scope_boundaries
            ),
        )
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[detector.group]) >= detector.min_length
    ]
    findings = []
    for detector, start, end, scope in candidates:
        in_scope = [
            (other, other_start, other_end)
            for other, other_start, other_end, other_scope in candidates
            if other_scope == scope
        ]
        gaps = [
            max(a - end, start - b)
            for other, a, b in in_scope
            if (detector.role == "secret") != (other.role == "secret")
        ]
        linked = any(0 <= gap <= max_distance for gap in gaps)
        if (
            detector.strong
            or linked
            and not any(
                other.strong and a <= start and end <= b for other, a, b in in_scope
            )
        ):
            findings.append((detector.kind, start, end, linked))
    return findings


def test_linking_matches_pairwise_brute_force(spark):
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_OPAQUE_TOKEN,
        FAKE_HEX_TOKEN,
        "user=ann",
        "pwd=h!2x",
        "token=abc123",
        "host: db.example",
        "db://bo:s3@h.example:5",
    ]
    separators = [" ", ";", "\n", "\n \n", "\n[next]\n", " 😀 ", " " * 39, " " * 41]
    rng = random.Random(1)
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(i % 9))
        for i in range(400)
    ]
    expected = [
        (doc_id, *finding)
        for doc_id, text in enumerate(texts)
        for finding in brute_force_findings(text, 40)
    ]
    assert_same_rows(
        find_secrets(frame(spark, [*enumerate(texts)]), reach=40).drop(
            "text_key", "rank"
        ),
        expected,
    )


def test_weak_matches_are_reported_only_near_a_complementary_match(spark):
    cases = {
        f"blob {FAKE_OPAQUE_TOKEN}": [],
        "user=ann host=db.example": [],
        f"{FAKE_ACCESS_KEY} {FAKE_OPAQUE_TOKEN}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_OPAQUE_TOKEN),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 256}{FAKE_OPAQUE_TOKEN}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_OPAQUE_TOKEN),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 257}{FAKE_OPAQUE_TOKEN}": [
            ("access", FAKE_ACCESS_KEY)
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_OPAQUE_TOKEN}": [("access", FAKE_ACCESS_KEY)],
        "[one]\nuser=ann\n[two]\npwd=h!2x": [],
        "Server=db.example;User Id=ann;Pwd=h!2x;": [
            ("host", "db.example"),
            ("account", "ann"),
            ("passphrase", "h!2x"),
        ],
        "pg://ann:s3!cr@db.example:5432/x": [
            ("url_password", "s3!cr"),
            ("url", "db.example:5432"),
        ],
        f"login: ann\npassword: {FAKE_OPAQUE_TOKEN}": [
            ("account", "ann"),
            ("assign", FAKE_OPAQUE_TOKEN),
        ],
    }
    texts = list(cases)
    actual = {text: [] for text in cases}
    for row in sorted(
        find_secrets(frame(spark, list(enumerate(texts)))).collect(),
        key=lambda row: row.start,
    ):
        actual[texts[row.doc_id]].append(
            (row.kind, texts[row.doc_id][row.start : row.end])
        )
    assert actual == cases


def test_redaction_masks_each_merged_span_once_and_preserves_other_text(spark):
    cases = [
        (
            1,
            f'😀 token = "{FAKE_HEX_TOKEN}" and {FAKE_HEX_TOKEN}',
            '😀 token = "#" and #',
        ),
        (1, f"{FAKE_ACCESS_KEY}{FAKE_HEX_TOKEN}!", "#!"),
        (None, f"secret=x{FAKE_HEX_TOKEN}x, é", "secret=#, é"),
        (2, "nothing to hide", "nothing to hide"),
        (4, f"\ufeff{FAKE_HEX_TOKEN}\ufeff\x00\uffff", "\ufeff#\ufeff\x00\uffff"),
        (3, None, None),
    ]
    docs = frame(spark, [case[:2] for case in cases * 2]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    redacted = redact_secrets(docs, mask="#")
    assert redacted.dtypes == docs.dtypes
    expected = [
        (doc_id, text, text and len(text), "extra") for doc_id, _, text in cases * 2
    ]
    assert_same_rows(redacted.select("doc_id", "text", "n_chars", "row"), expected)


def test_redacts_all_credentials_in_long_text(spark):
    text = "".join(f"é {i}: password = madeup{i}\n" for i in range(30_000))
    expected = "".join(f"é {i}: password = #\n" for i in range(30_000))
    assert redact_secrets(frame(spark, [(1, text)]), mask="#").first().text.split(
        "\n"
    ) == expected.split("\n")
