"""Mails under a policy in seconds, against a plain walk over made-up evaluations."""

from __future__ import annotations

import random
from datetime import date, timedelta

from builders import EVAL_SCHEMA, inventory, rules, ts
from asset_ledger.operators.alerts import alert_notifications, tier_alert_run

START = ts(2026, 1, 1)


def test_mails_keep_their_distance(spark):
    r = random.Random(4)
    rows = [(i, "new_sit", START + timedelta(hours=h), "TRIGGERED", 1) for i, h in enumerate([0, 71, 73, 144, 145])]
    rows += [(100 + i, r.choice(["new_dev", "new_prod", "gone"]), START + timedelta(seconds=r.choice([0.5, 3600]) * r.randint(0, 900)),
              r.choice(["TRIGGERED", "TRIGGERED", "OK", "ERROR"]), 1) for i in range(300)]
    waits = {"new_sit": "259200", "new_dev": "86400", "new_prod": "1.5", "new_test": "once"}
    expected, last = set(), {}
    for i, name, at, status, _ in sorted(rows, key=lambda x: (x[2], x[0])):
        if status == "TRIGGERED" and name in waits and (
                name not in last or at - last[name] >= timedelta(seconds=float(waits[name]))):
            last[name] = at
            expected |= {(i, "a@x.test"), (i, "b@x.test")}
    got = alert_notifications(spark.createDataFrame(rows, EVAL_SCHEMA), rules(spark, waits)).collect()
    assert {(x["evaluation_id"], x["recipient"]) for x in got} == expected and len(got) == len(expected)
    assert {0, 2, 4} == {i for i, _ in expected if i < 100}


def test_a_run_waits_for_the_interval(spark):
    table = inventory(spark, [{"dashboard_id": "a", "lifecycle_status": "ACTIVE", "workspace_environment": "SIT",
                               "create_time": ts(2026, 1, 4), "seed_timestamp": ts(2026, 1, 4, 9)}])
    past = spark.createDataFrame([(1, "new_sit", ts(2026, 1, 1, 13), "TRIGGERED", 1), (2, "new_sit", ts(2026, 1, 3, 13), "OK", 0)],
                                 EVAL_SCHEMA)
    for hour, sends in ((12, False), (13, True)):
        run = tier_alert_run(table, rules(spark, {"new_sit": "259200"}), past, date(2026, 1, 4), ts(2026, 1, 4, hour))
        assert run.where("alert_name = 'new_sit'").first()["notify"] is sends
