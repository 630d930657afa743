"""Reports on appeals, agreement, relapses and thresholds over small tables made up for the tests."""

import datetime as dt
from decimal import Decimal

from modspark.plans import reviews as RV

T0 = dt.datetime(2026, 1, 1)


def hours(n):
    return T0 + dt.timedelta(hours=n)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_appeal_outcomes(spark, tmp_path):
    write(spark, tmp_path, "mod_results", [
        ("model", "t1", ["spam", "spam", None], True, "overturned"), ("model", "t1", ["spam"], False, None),
        ("model", "t1", [None], True, None), ("human", None, None, False, None)],
        "decision_source string, tier_processed string, violations array<string>, is_appealed boolean, appeal_result string")
    found = {tuple(r) for r in RV.appeal_outcomes(spark, str(tmp_path)).collect()}
    assert found == {("model", "t1", "spam", 2, 1, 1, 0.5, 1.0), ("model", "t1", None, 1, 1, 0, 1.0, 0.0), ("human", None, None, 1, 0, 0, 0.0, None)}


VERDICT = "id string, content_id string, moderator_id string, decision string, created_at timestamp"


def test_moderator_agreement(spark, tmp_path):
    write(spark, tmp_path, "review_verdicts", [
        ("1", "c", "A", "rejected", hours(0)), ("2", "c", "A", "approved", hours(1)), ("3", "c", "B", "approved", hours(0)),
        ("4", "c", "C", "rejected", hours(0)), ("5", "d", "A", "approved", hours(0)), ("6", "d", "B", "rejected", hours(0)), ("7", "e", "D", "approved", hours(0))], VERDICT)
    found = {tuple(r) for r in RV.moderator_agreement(spark, str(tmp_path)).collect()}
    assert found == {("A", "B", 2, 1, 0.5), ("A", "C", 1, 0, 0.0), ("B", "C", 1, 0, 0.0)}


def test_repeat_offenders(spark, tmp_path):
    rows = [("m", "u", "mute", hours(0)), ("x", "u", None, hours(0)), ("z", "u", "noted", hours(5)), ("y", "u", None, hours(5)), ("w", "u", None, hours(6)),
            ("b", "v", "ban", hours(0)), ("c", "v", "warning", hours(720)), ("d", "v", None, hours(1440.5))]
    write(spark, tmp_path, "violations_log", rows, "id string, user_id string, action_taken string, created_at timestamp")
    found = {(r.sanction_id, r.sanction, r.relapse_id, r.hours_to_relapse) for r in RV.repeat_offenders(spark, str(tmp_path)).collect()}
    assert found == {("m", "mute", "y", 5.0), ("b", "ban", "c", 720.0)}


def test_score_thresholds(spark, tmp_path):
    write(spark, tmp_path, "review_verdicts", [("1", "bad", "m", "rejected", hours(0)), ("2", "good", "m", "rejected", hours(0)), ("3", "good", "m", "approved", hours(1)),
                                               ("4", "open", "m", "escalated", hours(0))], VERDICT)
    write(spark, tmp_path, "mod_results", [("r1", "bad"), ("r2", "bad"), ("r3", "good"), ("r4", "open")], "id string, content_id string")
    write(spark, tmp_path, "model_scores", [(r, *[None if x is None else Decimal(x)] * 6) for r, x in (("r1", "0.7000"), ("r2", None), ("r3", "0.3999"), ("r4", "0.9"))],
          "moderation_result_id string, " + ", ".join(f"{s} decimal(5,4)" for s in RV.SCORES))
    rows = RV.score_thresholds(spark, str(tmp_path)).collect()
    assert len(rows) == 606
    found = {str(r.threshold): tuple(r)[2:] for r in rows if r.score == "violence"}
    assert found["0.00"] == found["0.39"] == (2, 1, 0.5, 0.5)
    assert found["0.40"] == found["0.70"] == (1, 1, 1.0, 0.5)
    assert found["0.71"] == found["1.00"] == (0, 0, None, 0.0)
