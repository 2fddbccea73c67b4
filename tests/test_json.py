"""Reading JSON requests and catalogs. The broken documents here are made up for the tests."""

import json
import random

import pytest

from sunwake import Catalog, Signal
from sunwake.functions import json as expressions
from sunwake.layout import TIMESTAMP_FIELD
from sunwake.operators.messages import (
    audit_fields,
    parse_requests,
    count_rejections_by_reason,
)
from sunwake.plans.documents.queries import signal_catalog
from sunwake.sources.catalog_files import load_catalog
from tests.support import SMALL_CATALOG, assert_same_rows, write_catalog

JSON_TYPE_NAMES = {
    type(None): "null",
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    float: "number",
}


def reference_members(text: str) -> list[tuple] | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    return [
        (
            name,
            JSON_TYPE_NAMES[type(value)],
            *(
                value if type(value) is value_type else None
                for value_type in (str, float)
            ),
        )
        for name, value in document.items()
    ]


def test_fuzzed_documents_match_strict_python_json_parsing(spark):
    rng = random.Random(0)
    valid_json = '{"a": 1, "b":"x\\"\\\\y","a":[1,{"c":2,"c":3}], "~":null,"":-1e999,"e":"\\u00e4","f":true,"g":"7"}'
    mutations = [
        *"{}[],:\"\\ \n\t'0.e-~",
        "",
        "",
        "NaN",
        "Infinity",
        "null",
        ',{"end":1}]',
        "/**/",
    ]
    texts = {
        valid_json,
        "{}",
        '{"end":1}',
        '{},{"end":1}]',
        "{}]",
        "null",
        "5",
        '"{}"',
        " \r\n{ } ",
        "[{}]",
    }
    for _ in range(6_000):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(mutations)
                + text[offset + rng.randint(0, 2) :]
            )
        texts.add(text)
    extractors = (expressions.kind_of, expressions.as_string, expressions.as_number)
    member_expr = f"struct(member.name, {', '.join(extract('member.token') for extract in extractors)})"
    documents_df = spark.createDataFrame(zip(texts), "body string")
    parsed_df = documents_df.selectExpr(
        "body", f"transform({expressions.members('body')}, member -> {member_expr})"
    )
    for text, members in parsed_df.collect():
        assert members == reference_members(text), text


def test_invalid_requests_are_rejected_entirely_with_all_reasons(spark):
    expected = {
        '{"SPEED": 4, "note": [1]}': ("latest", None),
        '{"id": "a", "fan_speed": 4.0, "bps_fault": "true", "soc": null}': ("a", None),
        '{"speed": "x", "Speed": 1}': ("latest", None),
        '{"tstamp_unix": 9223372036854775807}': ("latest", None),
        '{"tstamp_unix": 9223372036854775808}': ("latest", "overflow in tstamp_unix"),
        '{"speed": "12", "fan_speed": 0.5}': (
            "latest",
            "not_a_number in speed, fraction in fan_speed",
        ),
        '{"speed": 1e999, "bps_fault": 2}': (
            "latest",
            "overflow in speed, not_boolean in bps_fault",
        ),
        '{"id": null}': (None, "id_not_text"),
        '{"speed": 1,}': (None, "unreadable"),
    }
    requests_df = parse_requests(
        spark.createDataFrame(zip(expected), "body string"),
        [TIMESTAMP_FIELD, *SMALL_CATALOG.fields],
    )
    assert {row.body: (row.id, row.reason) for row in requests_df.collect()} == expected


def test_integers_are_validated_without_double_precision_loss(spark):
    expected = {
        '{"tstamp_unix":-9223372036854775809}': "overflow in tstamp_unix",
        '{"tstamp_unix":-9223372036854775808}': -(2**63),
        '{"timestamp":1749427000000.00001}': "fraction in timestamp",
        '{"tstamp_unix":9007199254740993.0}': 2**53 + 1,
        '{"tstamp_unix":9223372036854775807.0}': 2**63 - 1,
        '{"timestamp":0.0012E+5}': 120,
        '{"timestamp":1200e-2}': 12,
        '{"timestamp":-0.0e99999999999}': 0,
        '{"timestamp":1e-400}': "fraction in timestamp",
        '{"tstamp_unix":1e99999999999}': "overflow in tstamp_unix",
        '{"bps_fault":1.00000000000000000001}': "not_boolean in bps_fault",
        '{"fan_speed":32768.0}': "overflow in fan_speed",
        f'{{"fan_speed":3,"serial":{"7" * 1_200}}}': 3,
    }
    messages_df = spark.createDataFrame(enumerate(expected), "seq long, body string")
    requests_df = parse_requests(messages_df, [TIMESTAMP_FIELD, *SMALL_CATALOG.fields])
    assert {
        row.body: row.reason or row.cells[0].whole for row in requests_df.collect()
    } == expected
    repeated_reasons = [
        ("overflow in tstamp_unix", 2, 1, 0),
        ("fraction in timestamp", 2, 1, 2),
    ]
    assert_same_rows(
        count_rejections_by_reason(requests_df).where("messages > 1"), repeated_reasons
    )
    assert_same_rows(
        audit_fields(messages_df, SMALL_CATALOG).where("NOT known"),
        [("serial", "number", False, 1, 12, 12)],
    )


def test_load_catalog_preserves_signal_order(spark, tmp_path):
    assert load_catalog(spark, write_catalog(tmp_path)).signals == SMALL_CATALOG.signals


@pytest.mark.parametrize(
    "text, complaint",
    [
        ('{"speed": [4,', "not a JSON object"),
        ('{"speed": [4]}', "malformed"),
        ("{}", "from 1 to"),
    ],
)
def test_load_catalog_rejects_invalid_file(spark, tmp_path, text, complaint):
    (tmp_path / "catalog.json").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        load_catalog(spark, tmp_path / "catalog.json")


@pytest.mark.parametrize("names", [["soc", "SOC"], ["timestamp"], ["a,b"]])
def test_catalog_rejects_duplicate_reserved_or_invalid_signal_names(names):
    with pytest.raises(ValueError, match="name"):
        Catalog(Signal(name, 4, "float", "", 0, 1, "") for name in names)


def test_unreadable_catalog_copies_are_reported(spark, datasets, caplog, tmp_path):
    signal_catalog(spark, datasets["awkward"], f"{tmp_path}/unreadable")
    assert (
        spark.read.parquet(f"{tmp_path}/unreadable")
        .select("copy_id")
        .distinct()
        .count()
        == 11
    )
    assert "11 catalog copies are unreadable" in caplog.text
