"""Exported files give back the exact values."""

from __future__ import annotations

import pytest

from cranklog.plans import export


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_texts_survive_the_round_trip(spark, tmp_path, fmt):
    # Texts made up for the test.
    texts = ["a\nb", 'say "hi"', "", None, " padded ", "x,y", "back\\slash", 'ends with \\"', "é\t"]
    rows = [(i, t) for i, t in enumerate(texts)]
    export.register({"export_rows": spark.createDataFrame(rows, "n int, t string")})
    back = export.export(spark, "SELECT n, t FROM export_rows", str(tmp_path / fmt), fmt)
    assert sorted((r.n, r.t) for r in back.collect()) == rows
