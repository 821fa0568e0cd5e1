"""A third of all commands on one key: results stay whole and exact."""

import datetime as dt

from pyspark.sql import functions as F

from memberflow.functions.members import member_id_for_seq
from memberflow.plans import replay


def test_hot_email_and_hot_member(spark):
    n = 60_000
    ts = F.lit(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    ids = spark.range(1, n + 1).withColumnRenamed("id", "seq").repartition(6)
    # Made-up sign-ups: every third one uses the same address in a different spelling.
    signups = ids.select(
        "seq", ts.alias("ts"),
        F.when(F.col("seq") % 3 == 0, F.concat(F.lit("  HOT@Example.com"), F.repeat(F.lit(" "), F.col("seq") % 4)))
        .otherwise(F.concat(F.lit("user"), F.col("seq").cast("string"), F.lit("@example.com"))).alias("email"),
        F.lit("Some Person").alias("full_name"))
    hot_member = member_id_for_seq(F.lit(3))
    # Made-up onboardings (seqs after every sign-up): every third one targets the hot address's member.
    onboards = ids.select(
        (F.col("seq") + n).alias("seq"), ts.alias("ts"),
        F.when(F.col("seq") % 3 == 0, hot_member).otherwise(member_id_for_seq(F.col("seq"))).alias("member_id"),
        F.array(F.lit("SLEEP_BETTER")).alias("goals"), F.lit(None).cast("date").alias("date_of_birth"))
    store = spark.createDataFrame([], "id string, email string, full_name string, status string, goals string, "
                                      "date_of_birth date, registered_at timestamp, onboarded_at timestamp")
    res = replay.replay_commands(signups, onboards, store)
    counts = {(r["command"], r["error_code"]): r["count"] for r in
              res.outcomes.groupBy("command", "error_code").count().collect()}
    distinct_emails = n - n // 3 + 1
    assert counts[("register", None)] == distinct_emails
    assert counts[("register", "EMAIL_TAKEN")] == n // 3 - 1
    # Every onboarding names an accepted member: each once, and the hot member a third of the time.
    assert counts[("onboard", None)] == distinct_emails
    assert counts[("onboard", "ALREADY_ONBOARDED")] == n // 3 - 1
    assert sum(counts.values()) == 2 * n
    assert res.members.count() == distinct_emails
