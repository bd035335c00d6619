"""Periods on bikes against a search at every instant, and the readings of bikes
against a search through all of them.  All installations are made up."""

from __future__ import annotations

import datetime as dt
import random

from cranklog.operators import periods

START = dt.datetime(2024, 1, 1)
SCHEMA = "component_id string, target_type string, target_id string, bike_id string, added_at string, removed_at string"


def day(n):
    return None if n is None else START + dt.timedelta(days=n)


def text(n):
    return None if n is None else day(n).isoformat() + "Z"


def plain_periods(rows, days):
    """Bikes that can be reached from each component on each day, in runs of days."""
    on = {}
    for t in range(days + 1):
        force = [r for r in rows if None not in (r[0], r[4]) and r[4] <= t and (r[5] is None or t < r[5])]
        for c in {r[0] for r in force}:
            seen, todo = {c}, [c]
            while todo:
                here = todo.pop()
                for _, kind, target, bike, _, _ in (r for r in force if r[0] == here):
                    if kind == "bike" and bike:
                        on.setdefault((c, bike), set()).add(t)
                    elif kind == "component" and target not in seen:
                        seen.add(target)
                        todo.append(target)
    out = set()
    for (c, bike), at in on.items():
        for t in sorted(at):
            if t - 1 not in at:
                end = next(x for x in range(t, days + 2) if x not in at)
                out.add((c, bike, day(t), None if end > days else day(end)))
    return out


def test_periods_equal_search_at_every_instant(spark):
    rng, rows = random.Random(8), []
    for _ in range(400):
        c, kind = f"c{rng.randrange(40)}", rng.choice(["bike", "component"])
        start = rng.randrange(60)
        end = None if rng.random() < 0.15 else start + rng.randrange(-2, 25)
        bike = rng.choice(["b1", "b2", "b3", None])
        rows.append((c, kind, f"c{rng.randrange(40)}" if kind == "component" else bike, bike if kind == "bike" else None, start, end))
    # A loop, a chain of five through a wheel that moves, and rows without ids.
    rows += [("x", "component", "y", None, 0, None), ("y", "component", "x", None, 0, None), ("y", "bike", "b9", "b9", 5, 9)]
    rows += [(f"k{i}", "component", f"k{i + 1}", None, i, 50 - i) for i in range(5)]
    rows += [("k5", "bike", "b1", "b1", 0, 20), ("k5", "bike", "b2", "b2", 20, 30), ("k5", "bike", "b2", "b2", 30, None)]
    rows += [(None, "bike", "b1", "b1", 0, None), ("z", "component", None, None, 0, None), ("z", "bike", "b1", "b1", None, None)]
    frame = spark.createDataFrame([(*r[:4], text(r[4]), text(r[5])) for r in rows + rows[:9]], SCHEMA)
    assert {tuple(r) for r in periods.bike_periods(frame).collect()} == plain_periods(rows, 90)


def test_unreadable_removal_leaves_installation_out(spark):
    frame = spark.createDataFrame([("a", "bike", "b", "b", text(0), "soon"), ("a", "bike", "b", "b", "2024-01-05T00:00:00Z\n", None)], SCHEMA)
    assert periods.bike_periods(frame).collect() == []


def test_distance_takes_last_reading_before(spark):
    reads = [("b", day(2), 1000.0), ("b", day(4), 5000.0), ("b", day(9), 4000.0), ("other", day(1), 1.0)]
    spans = [("c", "b", day(0), day(1)), ("c", "b", day(2), day(4)), ("c", "b", day(5), day(8)), ("d", "b", day(3), None), ("e", "unread", day(3), None)]
    found = periods.installation_distance(
        spark.createDataFrame(spans, "component_id string, bike_id string, from_at timestamp, to_at timestamp"),
        spark.createDataFrame(reads, "bike_id string, read_at timestamp, distance double"),
    )
    assert {(r.component_id, r.from_at): (r.start_km, r.end_km, r.start_read_at, r.end_read_at, r.distance_km) for r in found.collect()} == {
        ("c", day(0)): (None, None, None, None, None),
        ("c", day(2)): (1.0, 5.0, day(2), day(4), 4.0),
        ("c", day(5)): (5.0, 5.0, day(4), day(4), 0.0),
        ("d", day(3)): (1.0, 4.0, day(2), day(9), 3.0),
        ("e", day(3)): (None, None, None, None, None),
    }
