"""Alert episodes and per-minute states against plain recomputations."""

import datetime as dt
import os

import pytest

from modspark.plans import alerts as A
from modspark.plans.common import AS_OF

START = AS_OF - dt.timedelta(hours=24)


def _naive(t):
    return t.replace(tzinfo=None) if t is not None and t.tzinfo else t


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_episodes_are_the_long_runs_of_alerting_minutes(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    states = A.minute_states(spark, base, START, AS_OF).collect()
    end = _naive(AS_OF)
    want = set()
    for rule, hold in A.HOLD.items():
        held = sorted(_naive(r.minute) for r in states if r.rule == rule and r.state == "Alerting")
        runs, cur = [], []
        for m in held:
            if cur and m - cur[-1] == dt.timedelta(minutes=1):
                cur.append(m)
            else:
                if cur:
                    runs.append(cur)
                cur = [m]
        if cur:
            runs.append(cur)
        for run in runs:
            if len(run) > hold:
                resolved = None if run[-1] >= end else run[-1] + dt.timedelta(minutes=1)
                want.add((rule, run[0], run[0] + dt.timedelta(minutes=hold), resolved))
    got = {(r.rule, _naive(r.run_start), _naive(r.fires_at), _naive(r.resolved_at))
           for r in A.alert_episodes(spark, base, START, AS_OF).collect()}
    assert got == want


def test_minute_states_agree_with_evaluation_at_that_minute(spark, sf001):
    states = {(r.rule, _naive(r.minute)): r for r in A.minute_states(spark, sf001, START, AS_OF).collect()}
    for minutes_back in (0, 7, 61, 600, 1439):
        at = AS_OF - dt.timedelta(minutes=minutes_back)
        for r in A.evaluate_alerts(spark, sf001, at).collect():
            s = states[(r.rule, _naive(at))]
            assert s.state == r.state, (r.rule, at)
            assert (s.value is None) == (r.value is None)
            if r.value is not None:
                assert s.value == pytest.approx(r.value, rel=1e-9, abs=1e-9)
