"""Typing of raw event lines, checked against a plain-Python reading of the same JSON."""

import json

import pytest

from emberlake.operators import events as ops

GOOD = '"event_id": "e{n}", "event_type": "{t}", "timestamp": "2024-03-05 10:00:00", "user_id": {u}'
# Made-up raw lines for the test, including dirty ones.
ATTRIBUTES = [
    '{"revenue": 48.0, "receipt": "T-77"}',
    '{"advert": 4, "seconds": 21, "clicked": true}',
    '{"minutes": 12}',
    "[]",
    '["left", "right"]',
    "{}",
    '{"n": "12"}',
    '{"x": 1e3}',
    '{"score.bonus": 7.7, "Level": 3}',
    '{"a": 1, "b": 2, "a": 5}',
    '{"big": 3000000000}',
    '{"r": null}',
    '{"reward": {"item": "cape"}}',
    '{"neg": -2147483648, "f": 0.5}',
]


def expected_slots(text):
    """Reference typing with Python's json module (keys in source order, last value of a repeat)."""
    pairs = json.loads(text, object_pairs_hook=lambda kv: kv)
    if isinstance(pairs, list) and (not pairs or not isinstance(pairs[0], tuple)):
        return []
    order, values = [], {}
    for k, v in pairs:
        if k not in values:
            order.append(k)
        values[k] = v
    slots = []
    for k in order:
        v = values[k]
        if isinstance(v, bool):
            slots.append((k, None, None, None, v))
        elif isinstance(v, int):
            if not -(2**31) <= v < 2**31:
                return None
            slots.append((k, v, None, None, None))
        elif isinstance(v, float):
            slots.append((k, None, pytest.approx(v, rel=1e-6), None, None))
        elif isinstance(v, str):
            slots.append((k, None, None, v, None))
        else:
            return None
    return slots


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for i, attr in enumerate(ATTRIBUTES):
        rows.append(("data/2024-03-05/events-1.json", i + 1, "{" + GOOD.format(n=i, t="play", u=i) + f', "event_attribute": {attr}' + "}"))
    # Made-up dirty lines.
    rows += [
        ("data/2024-03-05/events-1.json", 100, ""),
        ("data/2024-03-05/events-1.json", 101, '{"event_id": "x", "even'),
        ("data/2024-03-05/events-1.json", 102, "{" + GOOD.format(n=102, t="play", u=1).replace("2024-03-05 10:00:00", "2024-03-05T10:00:00Z") + ', "event_attribute": []}'),
        ("data/2024-03-05/events-1.json", 103, "{" + GOOD.format(n=103, t="play", u=1).replace("2024-03-05 10:00:00", "2023-02-30 10:00:00") + ', "event_attribute": []}'),
        ("data/2024-03-05/events-1.json", 104, '{"event_id": "e104", "event_type": "play", "timestamp": "2024-03-05 10:00:00", "user_id": "7", "event_attribute": []}'),
        ("data/2024-03-05/events-1.json", 105, '{"event_id": "e105", "event_type": "play", "timestamp": "2024-03-05 10:00:00", "user_id": 7}'),
    ]
    return spark.createDataFrame(rows, "src_path string, line_no int, line string")


def test_typed_attributes_match_python(lines):
    got = {r.line_no: r.attributes for r in ops.typed_event_attributes(lines).collect()}
    for i, attr in enumerate(ATTRIBUTES):
        want = expected_slots(attr)
        have = got[i + 1]
        if want is None:
            assert have is None, attr
        else:
            assert [tuple(s) for s in have] == want, attr


def test_golden_attribute_slots(lines):
    got = {r.line_no: r.attributes for r in ops.typed_event_attributes(lines).collect()}
    purchase = got[1]
    assert [s.key for s in purchase] == ["revenue", "receipt"]
    assert purchase[0].float_value == 48.0 and purchase[0].int_value is None
    assert purchase[1].string_value == "T-77"
    view = got[2]
    assert [(s.key, s.int_value, s.bool_value) for s in view] == [("advert", 4, None), ("seconds", 21, None), ("clicked", None, True)]
    assert got[4] == [] and got[5] == [] and got[6] == []
    assert [(s.key, s.int_value) for s in got[10]] == [("a", 5), ("b", 2)]


def test_quarantine_reasons_partition_the_input(lines):
    parsed = ops.with_gold_columns(lines)
    reasons = {r.line_no: r.reason for r in parsed.select("line_no", "reason").collect()}
    assert reasons[100] == "not_json" and reasons[101] == "not_json"
    assert reasons[102] == "bad_timestamp" and reasons[103] == "bad_timestamp"
    assert reasons[104] == "missing_field" and reasons[105] == "missing_field"
    assert reasons[11] == "bad_attribute" and reasons[12] == "bad_attribute" and reasons[13] == "bad_attribute"
    assert reasons[1] is None and reasons[5] is None
    good = ops.gold_rows(parsed).count()
    bad = ops.quarantined_rows(parsed).count()
    assert good + bad == lines.count()


def test_gold_parts_come_from_the_event(lines):
    gold = ops.gold_events(lines).collect()
    assert {(r.year, r.month, r.day) for r in gold} == {(2024, 3, 5)}
    assert all(r.location is None for r in gold)


def test_attribute_profile_counts_last_value_once(lines):
    prof = {(r.attr_key, r.value_type): r.occurrences for r in ops.attribute_key_profile(lines).collect()}
    assert prof[("a", "integer")] == 1
    assert prof[("x", "number")] == 1 and prof[("revenue", "number")] == 1
    assert prof[("n", "string")] == 1 and prof[("r", "null")] == 1 and prof[("reward", "object")] == 1
    assert prof[("big", "integer")] == 1


def test_landed_paths(spark):
    from pyspark.sql import functions as F

    from emberlake.functions import events as E

    rows = [("data/2024-02-29/events-8.json",), ("/srv/in/data/2024-11-03/late batch.json",), ("data/unsorted/x.json",)]
    df = spark.createDataFrame(rows, "src_path string")
    got = [r[0] for r in df.select(E.landed_path(F.col("src_path"), "zone")).collect()]
    assert got == ["zone/2024/02/29/events-8.json", "zone/2024/11/03/late batch.json", None]
