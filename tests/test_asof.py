"""The last row posted by the time asked about, on small made-up rows."""

from __future__ import annotations

from datetime import datetime

from slatework.operators.asof import last_before


def test_last_row_within_and_before_the_hour(spark):
    at = lambda hour, minute: datetime(2025, 9, 7, hour, minute)
    posted = spark.createDataFrame(
        [("k", at(9, 5), 1), ("k", at(9, 5), 2), ("k", at(11, 30), 3), (None, at(9, 0), 4), ("k", None, 5)], "k string, posted timestamp_ntz, n int")
    questions = [("k", at(9, 0)), ("k", at(9, 5)), ("k", at(11, 0)), ("k", at(11, 0)), ("k", at(11, 30)), ("k", at(15, 0)), (None, at(12, 0)), ("k", None), ("other", at(12, 0))]
    found = last_before(spark.createDataFrame(questions, "k string, asked timestamp_ntz"), "asked", posted, "posted", ["k"], "n", "found")
    answers = [(r["k"], r["asked"], r["found"] and r["found"]["n"]) for r in found.collect()]
    expected = [(*q, n) for q, n in zip(questions, [None, 2, 2, 2, 3, 3, 4, None, None])]
    assert sorted(answers, key=str) == sorted(expected, key=str)
    # What the hours leave behind takes one aggregation.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
