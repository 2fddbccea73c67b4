"""Detect license and rights statements using ordered signature rules, in a single pass with no shuffle."""

from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from sunwake.functions.sql import named
from sunwake.llm.corpus import select_texts
from sunwake.llm.kernels.signature_rules import DETECTION_TYPE, Rule, scan

RULES_FILE = Path(__file__).with_name("license_rules.txt")


def load_rules(path: str | Path = RULES_FILE) -> list[Rule]:
    """Load one rule per line: label, priority, comma-separated keywords and pattern. ``#`` starts a comment line."""
    lines = [
        line
        for line in Path(path).read_text(encoding="utf-8").splitlines()
        if line.strip()[:1] not in ("", "#")
    ]
    fields = (line.strip().split(maxsplit=3) for line in lines)
    return [
        Rule(label, int(priority), tuple(keywords.split(",")), pattern)
        for label, priority, keywords, pattern in fields
    ]


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, sorted unsuppressed ``labels`` and a ``score`` per document.

    Each detection has its ``rule`` index and a word span from ``start`` to ``end`` (exclusive). It is ``suppressed``
    if contained in a detection of equal or higher priority, such as "General Public License" within "Lesser General
    Public License". The score is the highest priority divided by 100; null or empty text has no labels and scores 0.
    Texts are never truncated, duplicate rows each produce a result, and other columns are ignored.
    """
    schema = f"doc_id long, n_words long, detections array<{from_arrow_type(DETECTION_TYPE).simpleString()}>"
    scan_batches = partial(scan, rules=load_rules() if rules is None else list(rules))
    return (
        select_texts(docs)
        .drop("text_key")
        .mapInArrow(scan_batches, schema)
        .selectExpr(
            "*",
            "sort_array(array_distinct(filter(detections, found -> NOT found.suppressed).label)) AS labels",
            "coalesce(array_max(detections.priority), 0) / 100D AS score",
        )
    )


def aggregate_by_license(scanned_df: DataFrame) -> DataFrame:
    """Count ``documents`` and ``words`` per ``label``. Unlabeled documents are grouped under a null label."""
    exploded_df = scanned_df.selectExpr("explode_outer(labels) AS label", "n_words")
    return exploded_df.groupBy("label").agg(
        *named(documents="count(*)", words="sum(n_words)")
    )
