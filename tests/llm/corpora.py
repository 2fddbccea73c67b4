"""Small test corpora. All texts, names and credentials are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

# Column names that the operators use internally, which may collide with input columns.
CLASHING_COLUMNS = (
    "row",
    "text_key",
    "id",
    "start",
    "length",
    "rank",
    "score",
    "spans",
    "term",
    "words",
    "group",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ("ka", "lo", "mi", "nu", "pré", "ß", "ta", "vo", "xi", "zu", "ño", "qua")


def generate_text(seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def apply_random_edits(text: str, seed: int, edit_count: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(edit_count):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return " ".join(words)


PASSAGE = generate_text(1, 60)
BENCHMARK_ITEMS = [
    (2, generate_text(2, 30)),
    (10, generate_text(3, 20)),
    (11, "Short, ITEM!"),
    (12, "..."),
    (13, None),
    (14, generate_text(3, 20)),
]

EDGE_CASE_DOCS: list[Doc] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "one"),
    (6, "two words"),
    (
        7,
        "ÉTÉ İstanbul ΟΔΟΣ 😀 é a b  c\x00d it's  <|endoftext|> 12,5.  Ünder\n\nNew line  ",
    ),
    (-8, f"{generate_text(4, 40)} {PASSAGE} {generate_text(5, 10)}"),
    (9, f"{PASSAGE}.\n{generate_text(6, 80)}"),
    (10, generate_text(7, 200)),
    (11, generate_text(7, 200)),
    (12, apply_random_edits(generate_text(7, 200), 1, 2)),
    (13, generate_text(8, 30_000)),
    (14, "again " * 400),
    (15, "again " * 300),
    (
        16,
        f"{generate_text(9, 30)} {BENCHMARK_ITEMS[0][1].title()}; {BENCHMARK_ITEMS[1][1]} short item",
    ),
    (17, f"{generate_text(10, 900)} {BENCHMARK_ITEMS[1][1]}"),
    (
        18,
        f"😀 {generate_text(11, 20)} Token = \"{'ab12' * 8}\" All rights reserved. Licensed under CC BY-NC 4.0.",
    ),
    (19, "a line\na line\n\n\n \n \nanother # line *\na line\r\n" * 3),
    (2**62, generate_text(12, 50)),
]
# Adds duplicate rows, an id with two different texts, and rows with null ids.
DOCS_WITH_INVALID_IDS: list[Doc] = [
    *EDGE_CASE_DOCS,
    EDGE_CASE_DOCS[9],
    EDGE_CASE_DOCS[17],
    (6, PASSAGE),
    (None, BENCHMARK_ITEMS[0][1]),
    (None, None),
]


def frame(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    """Build a documents DataFrame that also has every column in `CLASHING_COLUMNS`."""
    df = spark.createDataFrame(_build_documents_table(docs))
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CLASHING_COLUMNS)
    ).repartition(3)


def write_corpus(folder: Path, docs: list[Doc], labels: dict[int, int | None]) -> str:
    tables = {
        "documents": _build_documents_table(docs),
        "benchmark": pa.table(list(zip(*BENCHMARK_ITEMS)), ["item_id", "text"]),
        "labels": pa.table(
            {
                "doc_id": pa.array(labels, pa.int64()),
                "quality": pa.array(labels.values(), pa.int32()),
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_pairs(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read the first two columns of a table as a list of tuples."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in pq.read_table(f"{data_dir}/{table_name}.parquet").columns[
                    :2
                ]
            )
        )
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(items: list | bytes, width: int) -> list[tuple]:
    return list(zip(*(items[offset:] for offset in range(width))))


def _build_documents_table(docs: list[Doc]) -> pa.Table:
    ids, texts = zip(*docs) if docs else ((), ())
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
