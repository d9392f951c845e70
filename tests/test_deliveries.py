"""Alert mail joined back to evaluations, on made-up messages with worked-out answers."""

from datetime import timedelta

from builders import EVAL_SCHEMA, inventory, rules, ts
from asset_ledger.operators.alerts import alert_outbox, tier_alert_run
from asset_ledger.operators.deliveries import alert_delivery_log, missed_notifications

MAIL_SCHEMA = ("mail_id bigint, alert_name string, dashboard_id string, recipient string, queued_at timestamp, "
               "status string, sent_at timestamp, attempts int")
T = ts(2026, 6, 1, 12, 30, 50)


def evaluations(spark):
    return spark.createDataFrame([
        (1, "new_sit", T, "TRIGGERED", 4), (2, "new_sit", T + timedelta(seconds=30), "TRIGGERED", 5),
        (3, "new_sit", T + timedelta(seconds=31), "OK", 0), (4, "new_sit", T + timedelta(days=1), "TRIGGERED", 6),
        (5, "new_dev", T, "TRIGGERED", 1)], EVAL_SCHEMA)


def mail(spark, rows):
    return spark.createDataFrame(
        [(n, alert, None, to, T + timedelta(seconds=after), status, T if status == "SENT" else None, 1)
         for n, (alert, to, after, status) in enumerate(rows)], MAIL_SCHEMA)


def test_a_message_belongs_to_the_latest_triggered_evaluation_of_the_minute_before(spark):
    log = mail(spark, [("new_sit", "a", 0, "SENT"), ("new_sit", "a", 29, "SENT"), ("new_sit", "a", 30, "SENT"),
                       ("new_sit", "a", 90, "SENT"), ("new_sit", "a", 91, "SENT"), ("gone", "a", 0, "SENT"),
                       ("new_sit", "a", 1, "BOUNCED"), (None, "a", 1, "SENT"), ("new_sit", "a", -1, "SENT")])
    found = {r["mail_id"]: (r["evaluation_id"], r["n_rows"]) for r in alert_delivery_log(log, evaluations(spark)).collect()}
    assert found == {0: (1, 4), 1: (1, 4), 2: (2, 5), 3: (2, 5), 4: (None, None), 5: (None, None), 8: (None, None)}


def test_missed_notifications_tell_what_became_of_each(spark):
    log = mail(spark, [("new_sit", "A@x.test", 5, "SENT"), ("new_sit", "a@x.test", 6, "BOUNCED"),
                       ("new_sit", "b@x.test", 5, "BOUNCED"), ("new_sit", "b@x.test", 6, "QUEUED"),
                       ("new_sit", "a@x.test", 35, "QUEUED"), ("new_sit", "b@x.test", 5000, "SENT")])
    found = {(r["evaluation_id"], r["recipient"]): r["outcome"]
             for r in missed_notifications(evaluations(spark), rules(spark), log).collect()}
    assert found == {(1, "b@x.test"): "bounced", (2, "a@x.test"): "waiting", (2, "b@x.test"): "never_queued",
                     (4, "a@x.test"): "never_queued", (4, "b@x.test"): "never_queued",
                     (5, "a@x.test"): "never_queued", (5, "b@x.test"): "never_queued"}


def test_an_alert_run_notifies_by_policy_and_writes_each_address_once(spark):
    day = ts(2026, 6, 2)
    table = inventory(spark, [
        {"dashboard_id": n, "workspace_environment": tier, "lifecycle_status": "ACTIVE", "create_time": day,
         "seed_timestamp": day} for n, tier in (("1", "SIT"), ("2", "Dev"), ("3", "Test"))])
    run = tier_alert_run(table, rules(spark, {"new_sit": "once", "new_test": "once"}),
                         evaluations(spark).where("evaluation_id in (1, 5)"), day.date())
    found = {r["alert_name"]: (r["status"], r["notify"], r["recipients"]) for r in run.collect()}
    both = ["a@x.test", "b@x.test"]
    assert found == {"new_sit": ("TRIGGERED", False, []), "new_dev": ("TRIGGERED", True, both),
                     "new_test": ("TRIGGERED", True, both), "new_prod": ("OK", False, [])}
    sent = alert_outbox(run, day.date()).select("alert_name", "recipient").collect()
    assert sorted(map(tuple, sent)) == [(a, r) for a in ("new_dev", "new_test") for r in both]
