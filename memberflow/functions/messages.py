"""HTTP statuses, problem messages and display texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from memberflow.functions.members import EMAIL_MAX_CHARS, NAME_MAX_UNITS
from memberflow.schemas import GOAL_CODES

#: Codes answered 404 and 409; every other rejection is 400.
NOT_FOUND_CODES = ("MEMBER_NOT_FOUND",)
CONFLICT_CODES = ("EMAIL_TAKEN", "ALREADY_ONBOARDED")


def rejection_status(error_code: Column) -> Column:
    """404 for not found, 409 for conflicts, 400 otherwise; null for no error."""
    return (F.when(error_code.isNull(), F.lit(None).cast("int"))
            .when(error_code.isin(*NOT_FOUND_CODES), F.lit(404))
            .when(error_code.isin(*CONFLICT_CODES), F.lit(409))
            .otherwise(F.lit(400)))


def outcome_status(error_code: Column, success_status: int | Column) -> Column:
    """The HTTP status of a command: ``success_status`` when accepted."""
    ok = success_status if isinstance(success_status, Column) else F.lit(success_status)
    return F.coalesce(rejection_status(error_code), ok).cast("int")


def rejection_detail(error_code: Column, email_norm: Column | None = None, raw_member_id: Column | None = None,
                     member_id: Column | None = None) -> Column:
    """The problem message of a rejection.

    ``email_norm`` feeds the email messages, ``raw_member_id`` the not-found
    message (it echoes the id as given) and ``member_id`` (canonical) the
    already-onboarded message.
    """
    none = F.lit(None).cast("string")
    email_norm = email_norm if email_norm is not None else none
    raw_member_id = raw_member_id if raw_member_id is not None else none
    member_id = member_id if member_id is not None else none
    goal_list = ", ".join(GOAL_CODES)
    return (
        F.when(error_code == "EMAIL_BLANK", F.lit("Email must not be blank"))
        .when(error_code == "EMAIL_INVALID", F.format_string("Email '%s' is not a valid email address", email_norm))
        .when(error_code == "NAME_BLANK", F.lit("Full name must not be blank"))
        .when(error_code == "NAME_TOO_LONG", F.lit(f"Full name must be at most {NAME_MAX_UNITS} characters"))
        .when(error_code == "EMAIL_TOO_LONG", F.lit(f"Email must be at most {EMAIL_MAX_CHARS} characters"))
        .when(error_code == "EMAIL_TAKEN", F.format_string("Email %s is already registered", email_norm))
        .when(error_code == "MEMBER_NOT_FOUND", F.format_string("Member %s was not found", raw_member_id))
        .when(error_code == "ALREADY_ONBOARDED",
              F.format_string("Member %s has already completed onboarding", member_id))
        .when(error_code == "GOALS_EMPTY", F.lit("Onboarding requires at least one wellness goal"))
        .when(error_code == "DOB_NOT_PAST", F.lit("Date of birth must be in the past"))
        .when(error_code == "GOAL_UNKNOWN", F.lit(f"Goals must be among {goal_list}"))
        .when(error_code == "ID_INVALID", F.format_string("Member id '%s' is not a valid UUID",
                                                          F.coalesce(raw_member_id, F.lit(""))))
        .when(error_code == "BODY_MALFORMED", F.lit("Request body is malformed"))
        .when(error_code == "FIELD_REQUIRED", F.lit("A required field is missing"))
    )


def goal_labels(goals: Column) -> Column:
    """Readable goal labels: underscores to spaces, lower case."""
    return F.transform(F.coalesce(goals, F.array().cast("array<string>")),
                       lambda g: F.lower(F.translate(g, "_", " ")))


def first_name(full_name: Column) -> Column:
    """The name up to, not including, its first space; the whole name without one."""
    return F.substring_index(full_name, " ", 1)


def welcome_line(full_name: Column, member_id: Column, status: Column, goals: Column) -> Column:
    """'Welcome, N! Member I is now S. Goals: G.' with goals joined by ', '."""
    joined = F.array_join(F.coalesce(goals, F.array().cast("array<string>")), ", ")
    return F.concat(F.lit("Welcome, "), full_name, F.lit("! Member "), member_id, F.lit(" is now "),
                    status, F.lit(". Goals: "), joined, F.lit("."))


def followup_question(missing_info: Column) -> Column:
    """The intake assistant's question for the fields still missing."""
    return F.concat(F.lit("I still need your "), F.array_join(missing_info, ", "),
                    F.lit(" before I can register you."))


def utc_instant_text(ts: Column) -> Column:
    """ISO-8601 UTC text of an instant, e.g. 2026-01-02T03:04:05Z.

    A non-zero fraction gets 3 or 6 digits, the fewer that hold it.  Built
    from epoch microseconds, so the session time zone does not matter.
    """
    micros = F.unix_micros(ts)
    day_micros = F.lit(86_400_000_000)
    days = F.floor(micros / day_micros)
    in_day = micros - days * day_micros
    date_text = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")
    secs = F.floor(in_day / 1_000_000)
    frac = in_day % 1_000_000
    clock = F.format_string("%02d:%02d:%02d", F.floor(secs / 3600).cast("int"),
                            F.floor((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"))
    frac_text = (F.when(frac == 0, F.lit(""))
                 .when(frac % 1000 == 0, F.format_string(".%03d", (frac / 1000).cast("int")))
                 .otherwise(F.format_string(".%06d", frac.cast("int"))))
    return F.when(ts.isNotNull(), F.concat(date_text, F.lit("T"), clock, frac_text, F.lit("Z")))
