"""Validation and normalisation rules of the member data model.

Each function returns a Column, so the rules compose into one projection that
whole-stage codegen compiles; nothing here leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from memberflow.functions.text import is_blank, java_trim, utf16_units
from memberflow.schemas import GOAL_CODES

#: Longest stored email, in characters.
EMAIL_MAX_CHARS = 320
#: Longest full name, in UTF-16 code units.
NAME_MAX_UNITS = 120

# One '@', a non-empty local part, and a domain with an interior dot; no ASCII
# whitespace (space, tab, LF, VT, FF, CR) anywhere.
_NOT_AT_OR_SPACE = r"[^@ \t\n\x{B}\f\r]"
EMAIL_SHAPE = rf"\A{_NOT_AT_OR_SPACE}+@{_NOT_AT_OR_SPACE}+\.{_NOT_AT_OR_SPACE}+\z"

# Five hex groups of 1-8, 1-4, 1-4, 1-4 and 1-12 digits joined by dashes.
UUID_SHAPE = (r"\A[0-9a-fA-F]{1,8}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,4}"
              r"-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,12}\z")
UUID_GROUP_WIDTHS = (8, 4, 4, 4, 12)

_MICROS_PER_DAY = 86_400_000_000


def normalise_email(email: Column) -> Column:
    """Trim U+0000 to U+0020 from both ends and lower-case (locale-free)."""
    return F.lower(java_trim(email))


def email_error(email: Column) -> Column:
    """EMAIL_BLANK, EMAIL_INVALID or null for a raw email."""
    norm = normalise_email(email)
    return (F.when(is_blank(email), F.lit("EMAIL_BLANK"))
            .when(~norm.rlike(EMAIL_SHAPE), F.lit("EMAIL_INVALID")))


def trim_name(name: Column) -> Column:
    """Trim U+0000 to U+0020 from both ends; case and inner spacing are kept."""
    return java_trim(name)


def name_error(name: Column) -> Column:
    """NAME_BLANK, NAME_TOO_LONG or null for a raw full name."""
    trimmed = trim_name(name)
    return (F.when(is_blank(name) | (trimmed == ""), F.lit("NAME_BLANK"))
            .when(utf16_units(trimmed) > NAME_MAX_UNITS, F.lit("NAME_TOO_LONG")))


def canonical_member_id(raw: Column) -> Column:
    """Canonical lower-case UUID text, or null when ``raw`` has no such form.

    Short groups are padded with leading zeros; anything else (braces,
    spaces, over-long groups, missing dashes) has no canonical form.
    """
    parts = F.split(raw, "-")
    groups = [F.lpad(F.lower(parts.getItem(i)), width, "0") for i, width in enumerate(UUID_GROUP_WIDTHS)]
    return F.when(raw.rlike(UUID_SHAPE), F.concat_ws("-", *groups))


def uuid_text_from_hex(hex32: Column) -> Column:
    """Group 32 hex digits 8-4-4-4-12 with dashes."""
    return F.concat_ws("-", *[F.substring(hex32, start, width)
                              for start, width in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def member_id_for_seq(seq: Column, namespace: str = "member:") -> Column:
    """Stable member id of the sign-up with sequence ``seq``.

    The MD5 digest of the namespace followed by ``seq`` in decimal, written as
    UUID text.  Retried tasks and replays get the same id; it is guessable, so
    it must never serve as a credential.
    """
    return uuid_text_from_hex(F.md5(F.concat(F.lit(namespace), seq.cast("string"))))


def goal_codes_array(codes: Sequence[str] = GOAL_CODES) -> Column:
    return F.array(*[F.lit(c) for c in codes]).cast("array<string>")


def goals_unknown(goals: Column, codes: Sequence[str] = GOAL_CODES) -> Column:
    """True when the array holds a null or a value that is not exactly a code."""
    known = goal_codes_array(codes)
    return F.coalesce(F.exists(goals, lambda g: g.isNull() | ~F.array_contains(known, g)), F.lit(False))


def clean_goal_set(goals: Column, codes: Sequence[str] = GOAL_CODES) -> Column:
    """The distinct known codes of ``goals`` in the fixed order."""
    return F.filter(goal_codes_array(codes), lambda code: F.coalesce(F.array_contains(goals, code), F.lit(False)))


def goals_error(goals: Column, codes: Sequence[str] = GOAL_CODES) -> Column:
    """GOAL_UNKNOWN, GOALS_EMPTY or null for an onboarding goal array."""
    return (F.when(goals_unknown(goals, codes), F.lit("GOAL_UNKNOWN"))
            .when(goals.isNull() | (F.size(goals) == 0), F.lit("GOALS_EMPTY")))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def dob_not_past(date_of_birth: Column, as_of: Column) -> Column:
    """True when a birth date is given and is not strictly before ``as_of``."""
    return date_of_birth.isNotNull() & (date_of_birth >= as_of)
