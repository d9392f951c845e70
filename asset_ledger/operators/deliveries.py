"""What became of alert mail: messages joined back to the evaluations that caused them.

The mail log does not name the evaluation behind a message.  The service queues
alert mail within a minute of the evaluation, so a message belongs to the latest
triggered evaluation of its alert in the minute before it was queued.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_ledger.operators.alerts import TRIGGERED, alert_notifications

SENT, BOUNCED = "SENT", "BOUNCED"


def _with_causes(mail: DataFrame, evaluations: DataFrame) -> DataFrame:
    """``mail`` with evaluation_id, evaluated_at and n_rows of each message's cause, or nulls.

    Both sides meet on the alert and the minute; an evaluation is filed under
    its own minute and the next, so the join stays an equality join however
    long the history of an alert is.
    """
    minute = F.expr("unix_seconds(evaluated_at) div 60")
    causes = evaluations.where(F.col("status") == TRIGGERED).select(
        F.col("alert_name").alias("_alert"), F.explode(F.array(minute, minute + 1)).alias("_minute"),
        F.struct("evaluated_at", "evaluation_id", "n_rows").alias("_cause"))
    matched = mail.join(
        causes, (F.col("alert_name") == F.col("_alert"))
        & (F.expr("unix_seconds(queued_at) div 60") == F.col("_minute"))
        & (F.col("_cause.evaluated_at") <= F.col("queued_at"))
        & (F.col("queued_at") <= F.col("_cause.evaluated_at") + F.expr("INTERVAL 60 SECONDS")), "left")
    latest = matched.groupBy(*mail.columns).agg(F.max("_cause").alias("_cause"))
    return latest.select(*mail.columns, "_cause.evaluation_id", "_cause.evaluated_at", "_cause.n_rows")


def alert_delivery_log(mail_log: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Every alert message sent, with the evaluation that caused it.

    ``day`` is the UTC day on which the message was queued; a retry may send it
    later.  A message without a cause (sent by hand, or of a deleted alert)
    stays, with nulls.
    """
    sent = mail_log.where((F.col("status") == SENT) & F.col("alert_name").isNotNull()).select(
        "mail_id", "alert_name", F.to_date("queued_at").alias("day"), "recipient", "sent_at", "queued_at")
    return _with_causes(sent, evaluations).drop("queued_at")


def missed_notifications(evaluations: DataFrame, rules: DataFrame, mail_log: DataFrame) -> DataFrame:
    """Notifications that were due but never sent: bounced, waiting or never queued.

    Addresses compare without regard to letter case.  One sent message settles
    a notification, whatever happened to others.
    """
    mail = mail_log.where(F.col("alert_name").isNotNull()).select(
        "mail_id", "alert_name", "recipient", "queued_at", "status")
    answers = _with_causes(mail, evaluations).where(F.col("evaluation_id").isNotNull()).groupBy(
        "evaluation_id", F.lower("recipient").alias("_address")).agg(
        F.max(F.col("status") == SENT).alias("_sent"), F.max(F.col("status") == BOUNCED).alias("_bounced"))
    due = alert_notifications(evaluations, rules).withColumn("_address", F.lower("recipient"))
    return due.join(answers, ["evaluation_id", "_address"], "left").where(
        ~F.coalesce("_sent", F.lit(False))).select(
        "evaluation_id", "alert_name", "evaluated_at", "recipient",
        F.when(F.col("_bounced"), "bounced").when(F.col("_bounced").isNotNull(), "waiting")
        .otherwise("never_queued").alias("outcome"))
