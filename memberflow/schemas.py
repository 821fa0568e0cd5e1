"""Fixed schemas, codes and statuses of the membership data model."""

from __future__ import annotations

from pyspark.sql import types as T

#: Wellness goal codes in their fixed order (the order goal sets are listed in).
GOAL_CODES = ("SLEEP_BETTER", "MOVE_MORE", "EAT_WELL", "STRESS_LESS", "BUILD_STRENGTH")

#: Member statuses a stored row may legally have.
MEMBER_STATUSES = ("REGISTERED", "ONBOARDED")

#: Event types of the member event log.
MEMBER_REGISTERED = "MemberRegistered"
MEMBER_ONBOARDED = "MemberOnboarded"

SIGNUP_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("email", T.StringType()),
    T.StructField("full_name", T.StringType()),
])

ONBOARDING_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("goals", T.ArrayType(T.StringType())),
    T.StructField("date_of_birth", T.DateType()),
])

API_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

INTENT_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("body", T.StringType()),
])

STORED_MEMBER_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("goals", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("onboarded_at", T.TimestampType()),
]

#: The flat stored layout: goals as one comma-joined string.
MEMBER_STORE = T.StructType(STORED_MEMBER_FIELDS)
MEMBER_COLUMNS = [f.name for f in STORED_MEMBER_FIELDS]

MEMBER_SAVES = T.StructType([
    T.StructField("save_seq", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
    *STORED_MEMBER_FIELDS,
])

CHAT_TURNS = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
])

GOAL_CATALOG = T.StructType([
    T.StructField("goal", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("label", T.StringType()),
])

TABLE_SCHEMAS = {
    "signup_requests": SIGNUP_REQUESTS,
    "onboarding_requests": ONBOARDING_REQUESTS,
    "api_requests": API_REQUESTS,
    "intent_messages": INTENT_MESSAGES,
    "member_store": MEMBER_STORE,
    "member_saves": MEMBER_SAVES,
    "chat_turns": CHAT_TURNS,
    "goal_catalog": GOAL_CATALOG,
}

OUTCOMES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("command", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("detail", T.StringType()),
])

MEMBER_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("goals", T.ArrayType(T.StringType())),
    T.StructField("occurred_at", T.TimestampType()),
])
