"""The stored history of components doesn't depend on the order in which runs
arrive.  Runs and states are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from cranklog.plans import version_history

STATES = "run_id long, component_id string, state struct<status: string, name: string, type: string>"


def plain_versions(runs, states):
    out = []
    for user in {r[0] for r in runs}:
        own = sorted((r for r in runs if r[0] == user), key=lambda r: (r[1], r[2]))
        for part in {c for r, c, _ in states if r in {x[2] for x in own}}:
            line = [(r, dict(((x, y), s) for x, y, s in states).get((r[2], part), ("absent", None, None))) for r in own]
            line = list(itertools.dropwhile(lambda x: x[1][0] == "absent", line))
            groups = [(state, [r for r, _ in g]) for state, g in itertools.groupby(line, key=lambda x: x[1])]
            for n, (state, members) in enumerate(groups):
                end = groups[n + 1][1][0][1] if n + 1 < len(groups) else None
                out.append((user, part, n + 1, members[0][2], *state, members[0][1], end, len(members)))
    return sorted(out)


def test_any_order_and_repeats_give_the_same_history(spark, tmp_path):
    rng = random.Random(2)
    runs = [(f"u{i % 2}", dt.datetime(2025, 1, 1 + i // 3), 100 - i) for i in range(12)]
    states = [
        (run, f"c{c}", (rng.choice(["installed", "retired"]), rng.choice(["n", None]), "chain"))
        for _, _, run in runs for c in range(6) if rng.random() < 0.7
    ]
    expected = plain_versions(runs, states)
    observed = spark.createDataFrame(states, STATES)
    for attempt in range(3):
        rng.shuffle(runs)
        root, at = str(tmp_path / str(attempt)), 0
        while at < len(runs):
            step = rng.randint(1, 5)
            batch = spark.createDataFrame(runs[max(0, at - 1) : at + step], "user_id string, started_at timestamp, run_id long")
            version_history.apply_runs(spark, root, batch, observed)
            at += step
        assert sorted(map(tuple, version_history.read_versions(spark, root).collect())) == expected


def test_late_run_rewrites_only_what_it_changes(spark, tmp_path):
    runs = [("u", dt.datetime(2025, 1, d), d) for d in (1, 2, 3)]
    same = ("installed", "n", "chain")
    states = spark.createDataFrame([(r, c, same) for r in (1, 2, 3) for c in "ab" if (r, c) != (2, "b")], STATES)
    schema, root = "user_id string, started_at timestamp, run_id long", str(tmp_path / "h")
    version_history.apply_runs(spark, root, spark.createDataFrame([runs[0], runs[2]], schema), states)
    version_history.apply_runs(spark, root, spark.createDataFrame([runs[1]], schema), states)
    assert {r.component_id for r in spark.read.parquet(f"{root}/v=1/starts").collect()} == {"b"}
    found = version_history.read_versions(spark, root).orderBy("component_id", "version").collect()
    assert [(r.component_id, r.status, r.runs) for r in found] == [("a", "installed", 3), ("b", "installed", 1), ("b", "absent", 1), ("b", "installed", 1)]
