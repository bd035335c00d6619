"""Suggestions equal a comparison of all types with each other.  Types are made up."""

from __future__ import annotations

import random
from collections import Counter

from cranklog.operators import spelling


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def edited(rng, text):
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(text))
        text = text[:at] + rng.choice(["", "é", "x", "轮"]) + text[at + rng.randint(0, 1) :]
    return text


def test_short_and_long_types_against_all_pairs(spark):
    rng = random.Random(8)
    # Sizes around the limit between the two ways of searching, and beyond it.
    stems = ["", "a", "tire", "chain", *("".join(rng.choice("abcdé") for _ in range(n)) for n in (38, 40, 41, 42, 43, 90, 200))]
    words = Counter(" ".join(edited(rng, rng.choice(stems)).split()) for _ in range(400))
    rows = [(w,) for w in words.elements()] + [(None,), (" TIRE ",)]
    words["tire"] += 1
    expected = set()
    for a in words:
        for b in words:
            if (words[a], b) < (words[b], a) and abs(len(a) - len(b)) <= 2 and 1 <= (d := distance(a, b)) <= 2:
                expected.add((a, b, d, words[a], words[b]))
    found = [tuple(r) for r in spelling.type_suggestions(spark.createDataFrame(rows, "type string")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert {len(a) > 45 for a, *_ in found} == {True, False}
