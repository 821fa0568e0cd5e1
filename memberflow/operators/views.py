"""Read views of members and keyed lookups against the stored table.

The service answers one id or one email at a time; here the lookups run for
a whole table of keys with one equi-join each.  Both sides are keyed by the
lookup value, so a repeated key costs a repeated probe row, never a
repeated build row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.functions.members import canonical_member_id, normalise_email
from memberflow.functions.messages import first_name, goal_labels, welcome_line
from memberflow.sources.store import clean_members
from memberflow.sources.tables import with_null_safe_key


def member_view(loaded: DataFrame) -> DataFrame:
    """The read view of clean members: goals always an array, empty without a profile."""
    return clean_members(loaded).select(
        "id", "email", "full_name", "status",
        F.coalesce(F.col("goals"), F.array().cast("array<string>")).alias("goals"),
        "date_of_birth", "registered_at", "onboarded_at")


def member_messages(view: DataFrame) -> DataFrame:
    """Display texts of each member: first name, goal labels and the welcome line."""
    return view.select(
        "id",
        first_name(F.col("full_name")).alias("first_name"),
        goal_labels(F.col("goals")).alias("goal_labels"),
        welcome_line(F.col("full_name"), F.col("id"), F.col("status"), F.col("goals")).alias("welcome"),
    )


def get_members(lookups: DataFrame, loaded: DataFrame) -> DataFrame:
    """Answer id lookups against loaded stored members.

    ``lookups`` has ``seq`` and ``raw_id``.  Each gets ID_INVALID (400),
    MEMBER_NOT_FOUND (404), the stored row's load problem (500) or the view
    (200).
    """
    keyed = lookups.select("seq", canonical_member_id(F.col("raw_id")).alias("member_id"))
    members = loaded.select(F.col("id").alias("member_id"), "email", "status", "goals", "problem",
                            F.lit(True).alias("_found"))
    j = (with_null_safe_key(keyed, "member_id", "_key")
         .join(members.withColumnRenamed("member_id", "_id"), F.col("_key") == F.col("_id"), "left"))
    error_code = (F.when(F.col("member_id").isNull(), F.lit("ID_INVALID"))
                  .when(F.col("_found").isNull(), F.lit("MEMBER_NOT_FOUND"))
                  .otherwise(F.col("problem")))
    status = (F.when(F.col("member_id").isNull(), F.lit(400))
              .when(F.col("_found").isNull(), F.lit(404))
              .when(F.col("problem").isNotNull(), F.lit(500))
              .otherwise(F.lit(200)))
    ok = error_code.isNull()
    return j.select(
        "seq", "member_id", error_code.alias("error_code"), status.cast("int").alias("http_status"),
        F.when(ok, F.col("email")).alias("email"), F.when(ok, F.col("status")).alias("member_status"),
        F.when(ok, F.col("goals")).alias("goals"))


def stored_email_index(store: DataFrame) -> DataFrame:
    """Per normalised stored email: how many rows hold it and the smallest id."""
    return (store.select(normalise_email(F.col("email")).alias("email_norm"), "id")
            .groupBy("email_norm")
            .agg(F.count("*").alias("stored_matches"), F.min("id").alias("member_id")))


def find_members_by_email(emails: DataFrame, store: DataFrame) -> DataFrame:
    """For each distinct normalised email, the stored members holding it."""
    distinct = emails.select("email_norm").distinct()
    j = distinct.join(stored_email_index(store), "email_norm", "left")
    return j.select("email_norm", F.coalesce(F.col("stored_matches"), F.lit(0)).cast("bigint").alias("stored_matches"),
                    "member_id")


def split_taken(valid_signups: DataFrame, store: DataFrame) -> DataFrame:
    """Flag each valid sign-up whose normalised email a stored member holds."""
    taken = (store.select(normalise_email(F.col("email")).alias("email_norm")).distinct()
             .withColumn("taken", F.lit(True)))
    return (valid_signups.select("seq", "email_norm").join(taken, "email_norm", "left")
            .select("seq", "email_norm", F.coalesce(F.col("taken"), F.lit(False)).alias("taken")))
