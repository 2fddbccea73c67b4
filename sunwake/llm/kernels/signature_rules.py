"""Match ordered signature rules against tokenized texts."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa

from sunwake.llm.kernels.arrays import chunks

DETECTION_TYPE = pa.struct(
    {
        "rule": pa.int32(),
        "label": pa.string(),
        "priority": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "suppressed": pa.bool_(),
    }
)

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class Rule(NamedTuple):
    """A detection rule, evaluated only on texts that contain one of its ``keywords``.

    ``pattern`` is a regex matched against whole lowercase words joined by single spaces.
    """

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str


def scan(
    batches: Iterable[pa.RecordBatch], rules: Sequence[Rule]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's word count and detections, evaluating only the rules that have a keyword in the text."""
    patterns = [re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules]
    rule_ids_by_keyword = defaultdict(set)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            rule_ids_by_keyword[keyword.encode()].add(rule_id)
    keywords = frozenset(rule_ids_by_keyword)
    for chunk in chunks(batches):
        word_counts, detections = [], []
        for text in chunk["text"].cast(pa.binary()).to_pylist():
            words = text.translate(_NORMALIZATION_TABLE).split()
            candidate_ids = {
                rule_id
                for keyword in keywords.intersection(words)
                for rule_id in rule_ids_by_keyword[keyword]
            }
            normalized_text = b" %b " % b" ".join(words) if candidate_ids else b""
            matches = [
                (rule_id, *span)
                for rule_id in candidate_ids
                for span in _find_word_spans(patterns[rule_id], normalized_text)
            ]
            word_counts.append(len(words))
            detections.append(list(_resolve_overlaps(matches, rules)))
        detections_array = pa.array(detections, pa.list_(DETECTION_TYPE))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": word_counts,
                "detections": detections_array,
            }
        )


def _find_word_spans(
    pattern: re.Pattern, normalized_text: bytes
) -> Iterator[tuple[int, int]]:
    word_index = byte_offset = 0
    for match in pattern.finditer(normalized_text):
        word_index += normalized_text.count(b" ", byte_offset, match.start())
        byte_offset = match.start()
        yield word_index, word_index + match[0].count(b" ")


def _resolve_overlaps(
    matches: list[tuple[int, int, int]], rules: Sequence[Rule]
) -> Iterator[tuple]:
    """Yield detections in text order, marking as suppressed any contained in another of equal or higher priority.

    Enclosing spans sort first, with ties broken by priority and then rule order, so a single sweep that tracks the
    maximum end position per priority is enough.
    """
    max_end_by_priority: dict[int, int] = {}
    for rule_id, start, end in sorted(
        matches,
        key=lambda match: (match[1], -match[2], -rules[match[0]].priority, match[0]),
    ):
        label, priority, _, _ = rules[rule_id]
        suppressed = any(
            other_priority >= priority and max_end >= end
            for other_priority, max_end in max_end_by_priority.items()
        )
        max_end_by_priority[priority] = max(end, max_end_by_priority.get(priority, 0))
        yield rule_id, label, priority, start, end, suppressed
