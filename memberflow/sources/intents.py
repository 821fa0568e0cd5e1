"""Intent messages from the chat intake assistant to the operations agent.

A message body is meant to be a JSON object with ``full_name``, ``email``,
``goals`` (codes) and ``date_of_birth`` (ISO text).  A body that is not a JSON
object, or whose goals are not an array, is malformed.  A required field that
is absent or empty (null, false, zero, an empty string, array or object) is
listed in ``missing_info``, in the order full_name, email, goals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.sources import json_fields as J

#: Required intent fields, in the order they are reported missing.
REQUIRED_FIELDS = ("full_name", "email", "goals")


def parse_intent_messages(messages: DataFrame) -> DataFrame:
    """Parse intent bodies; ``messages`` must be distinct by ``seq``.

    Returns ``seq, ts, task_id, full_name, email, goals, date_of_birth,
    missing_info, error_code, body``; ``error_code`` is INTENT_MALFORMED,
    INTENT_INCOMPLETE or null.  A ``missing_info`` member inside the body is
    ignored: the list is recomputed from the fields.
    """
    messages = messages.withColumn("_v", J.parse(F.col("body"))).withColumn("_numbers", J.parse_numbers_as_text(F.col("body")))
    v, numbers = F.col("_v"), F.col("_numbers")
    fields = {name: J.member(v, name) for name in ("full_name", "email", "goals", "date_of_birth")}
    goals_type = J.type_of(fields["goals"])
    malformed = (v.isNull() | ~J.is_object(v)
                 | (J.is_present_non_null(fields["goals"])
                    & ~F.coalesce(goals_type.startswith("ARRAY"), F.lit(False))))
    missing = F.filter(
        F.array(*[F.when(J.is_falsy(fields[name]), F.lit(name)) for name in REQUIRED_FIELDS]),
        lambda x: x.isNotNull())
    missing = F.when(malformed, F.array().cast("array<string>")).otherwise(missing)
    goals = F.coalesce(J.elements_as_text(fields["goals"], J.member(numbers, "goals")), F.array().cast("array<string>"))
    error = (F.when(malformed, F.lit("INTENT_MALFORMED"))
             .when(F.size(missing) > 0, F.lit("INTENT_INCOMPLETE")))

    def value(name):
        return F.when(~malformed, J.text_of(v, numbers, name))

    return messages.select(
        "seq", "ts", "task_id",
        value("full_name").alias("full_name"),
        value("email").alias("email"),
        F.when(~malformed, goals).alias("goals"),
        value("date_of_birth").alias("date_of_birth"),
        missing.alias("missing_info"),
        error.alias("error_code"),
        "body",
    )
