"""Saved results: shared while the input stays the same, made anew when it changes."""

import shutil

import pytest
from pricelift.plans import uplift
from pricelift.sources.saved import SavedResults, fingerprint


def test_fingerprint_sees_rows_not_their_order(spark):
    rows = [(1, "a", None), (2, None, "a"), (2, None, "a"), (3, None, None)]
    frame = lambda some, n=1: spark.createDataFrame(some, "id long, x string, y string").repartition(n)
    same = fingerprint([frame(rows)], 5)
    assert same == fingerprint([frame(rows[::-1], 3).select("y", "id", "x")], 5)
    changed = [rows[:3], rows + rows[:1], [(1, None, "a"), *rows[1:]], [(1, "a", ""), *rows[1:]]]
    others = [fingerprint([frame(r)], 5) for r in changed] + [fingerprint([frame(rows)], 6)]
    assert same not in others and len(set(others)) == len(others)


def test_an_unfinished_result_is_made_again(spark, tmp_path):
    saved, made = SavedResults(spark, str(tmp_path)), []

    def stops(path):
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        saved.get("k", stops)
    first = saved.get("k", made.append)
    assert saved.get("k", made.append) == first and made == [first]
    assert saved.get("other", made.append) != first and len(made) == 2


def test_recommendations_follow_other_guardrails_without_a_fit(spark, tmp_path, monkeypatch):
    rows = [("toys", "north", "gold", 0.05, 110.0, 100.0, 10.0, 0.10, 40), ("toys", "north", "gold", 0.2, 150.0, 100.0, 50.0, 0.5, 40),
            ("pets", "south", "gold", 0.1, 104.0, 100.0, 4.0, 0.04, 40)]
    monkeypatch.setattr(uplift, "saved_uplift", lambda *_: spark.createDataFrame(rows, uplift.UPLIFT_SCHEMA))
    found = lambda **rails: [(r.category, r.discount_rate) for r in uplift.pricing_recommendations(
        spark, "unused", str(tmp_path), **rails).collect()]
    assert found() == [("toys", 0.05)]
    assert found(max_discount=0.2) == [("toys", 0.2)]
    assert found(min_uplift_pct=0.04) == [("toys", 0.05), ("pets", 0.1)]
    assert found(min_samples=41) == []
