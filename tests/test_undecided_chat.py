"""Reports of undecided messages are the same however the streams are cut and restarted."""

import datetime as dt
import random

from modspark.streaming.undecided import undecided_chat

START = dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)
WAIT, DAY = 60, 86_400


def undecided_by_recount(messages, decisions):
    newest = max(t for _, t, _ in messages)
    times = {}
    for i, t, _ in messages:
        times.setdefault(i, set()).add(t)
    return {(i, t, min(c for j, u, c in messages if (i, t) == (j, u))) for i, own in times.items() for t in own
            if t <= newest - WAIT and not any(t - DAY <= u < t for u in own)
            and not any(i == j and t - DAY <= u <= t + WAIT for j, u in decisions)}


def test_cuts_and_restarts_change_no_report(spark, tmp_path):
    # Made up for the test: ids that come back for days, at and around the limits, and decisions early, late or never.
    pick = random.Random(3)
    messages = [(f"m{pick.randrange(25)}", pick.randrange(5 * DAY), f"c{pick.randrange(3)}") for _ in range(60)]
    messages += [(i, t + d, "c9") for i, t, _ in messages[:20] for d in (0, pick.choice([DAY - 1, DAY, DAY + 1]))]
    decisions = [(i, t + pick.choice([-DAY - 1, -DAY, 0, WAIT, WAIT + 1])) for i, t, _ in messages[10:60]]
    moment = lambda t: START + dt.timedelta(seconds=t)
    messages.sort(key=lambda r: r[1])
    decisions.sort(key=lambda r: r[1])

    def write(name, rows, schema):
        spark.createDataFrame([(r[0], moment(r[1]), *r[2:]) for r in rows], schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")

    def run():
        streams = [spark.readStream.schema(s).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{n}*.parquet") for n, s in schemas.items()]
        found = [(r.message_id, round((r.arrived_at.astimezone(dt.timezone.utc) - START).total_seconds()), r.channel_id)
                 for r in undecided_chat(*streams, f"{tmp_path}/out", f"{tmp_path}/progress").collect()]
        assert len(found) == len(set(found))
        return set(found)

    schemas = {"log": "message_id string, ingest_ts timestamp, channel_id string", "decided": "message_id string, created_at timestamp"}
    ends = [(30, 5), (70, 12), (len(messages), len(decisions))]  # decisions lag behind at first
    m = d = 0
    for part, (to_m, to_d) in enumerate(ends):
        half = (m + to_m) // 2
        write(f"log{part}a", messages[m:half], schemas["log"])
        write(f"log{part}b", messages[half:to_m], schemas["log"])
        write(f"decided{part}", decisions[d:to_d], schemas["decided"])
        m, d = to_m, to_d
        assert run() == undecided_by_recount(messages[:m], decisions[:d])
    assert run() == undecided_by_recount(messages, decisions) != set()
