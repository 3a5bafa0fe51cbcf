"""Fields of JSON details, invented for these tests, keep their written form; text that is no single object gives none."""

from __future__ import annotations

import json

import pytest

from tenderlens.functions.text import money
from tenderlens.operators.staging import parsed_json
from tenderlens.sources.schemas import AWARD_JSON

LONG = "word \"quoted\" {1: 2} " * 3000

CASES = [
    ('{"Contract Value":"5"}', "5"),
    ('{"Contract Value":"5"} \n', "5"),
    ('{"Contract Value":"5"} junk}', None),
    ('{"Contract Value":"5"}}', None),
    ('{"Contract Value":"5"} junk', None),
    ('{"Contract Value":"5"}{"Contract Value":"6"}', None),
    ('{"Contract Value":"5", "Tender Type": "a } b"}', "5"),
    ('{"Contract Value":"5", "other": {"x": {}}}', "5"),
    ('{"Contract Value": 12345678901.5}', "12345678901.5"),
    ('{"Contract Value": 500.00, "Tender Type": 7}', "500.00"),
    ('{"Tender Type": "x\\": 5", "Contract Value" : -0.10 }', "-0.10"),
    ('{"Contract Value": 1e3}', "1e3"),
    ('{"Contract Value": 007}', None),
    ('{"Contract Value": 5 6}', None),
    ('{"Contract Value": null}', None),
    ('{"Contract Value": true}', "true"),
    ("{'Contract Value':'5'}", None),
    ('{"Contract Value":"5"', None),
    ('{}', None),
    ('', None),
    (None, None),
    (json.dumps({"Tender Description": LONG, "Contract Value": 1234567890.25}), "1234567890.25"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "i int, details_json string")
    fields = rows.withColumn("j", parsed_json("details_json", AWARD_JSON))
    return fields.select("i", "j", money(fields["j"]["Contract Value"]).alias("value")).orderBy("i").collect()


def test_values_as_written(parsed):
    assert [r["j"] and r["j"]["Contract Value"] for r in parsed] == [wanted for _, wanted in CASES]
    assert parsed[9]["j"]["Tender Type"] == "7" and parsed[10]["j"]["Tender Type"] == 'x": 5'
    assert parsed[-1]["j"]["Tender Description"] == LONG


def test_large_numbers_as_money(parsed):
    assert str(parsed[8]["value"]) == "12345678901.50"
