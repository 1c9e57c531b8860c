"""Purchases credited to clicks; all events are made up for the tests."""

import json

from emberlake.operators import attribution


def lines(spark, events):
    rows = []
    for i, (event_id, kind, time, user, attribute) in enumerate(events):
        event = {"event_id": event_id, "event_type": kind, "timestamp": f"2024-03-{time}", "user_id": user, "event_attribute": attribute}
        rows.append(("data/2024-03-05/events-1.json", i, json.dumps(event)))
    return spark.createDataFrame([*rows, ("data/x.json", 1, "{"), ("data/x.json", 2, None)], "src_path string, line_no int, line string")


def click(creative, clicked=True):
    return {"creative_id": creative, "is_click": clicked}


def credited(frame):
    return {r["creative_id"]: tuple(r)[1:] for r in frame.collect()}


def test_the_last_click_within_a_week_is_credited(spark):
    events = [
        ("a", "view", "01 10:00:00", 1, click(7)),
        ("b", "view", "01 10:30:00", 1, click(8, False)),
        ("c", "purchase", "08 10:00:00", 1, {"revenue": 5}),  # a week later to the second
        ("d", "purchase", "08 10:00:01", 1, {"revenue": 2.5}),
        ("e", "purchase", "01 09:59:59", 1, {"revenue": 1}),
        ("f", "purchase", "01 10:00:00", 2, {"revenue": "9"}),
        ("g", "view", "02 10:00:00", 3, click(7)),
        ("i", "view", "02 10:00:00", 3, click(10)),
        ("h", "view", "02 10:00:00", 3, click(9)),
        ("a0", "purchase", "02 10:00:00", 3, {"revenue": 4}),  # clicks of the same second come first, the greatest id last
        ("a0", "purchase", "02 10:00:00", 3, {"revenue": 4}),
        ("k", "view", "02 11:00:00", 3, click("12")),
        ("l", "view", "02 11:00:00", 3, []),
        ("m", "purchase", "02 12:00:00", 3, []),
    ]
    want = {7: (2, 1, 5.0), 9: (1, 0, 0.0), 10: (1, 2, 4.0), None: (0, 3, 3.5)}
    assert credited(attribution.creative_revenue(lines(spark, events))) == want
    assert credited(attribution.creative_revenue(lines(spark, events[::-1]))) == want
    assert credited(attribution.creative_revenue(lines(spark, events), days=6))[7] == (2, 0, 0.0)


def test_no_events(spark):
    assert credited(attribution.creative_revenue(lines(spark, []))) == {}
    assert credited(attribution.creative_revenue(lines(spark, [("a", "view", "01 10:00:00", 1, click(7))]))) == {7: (1, 0, 0.0)}
