"""Column expressions used by every job; all run inside the JVM (no UDFs)."""

from memberflow.functions.text import (
    is_blank, java_trim, python_strip, utf16_units,
)
from memberflow.functions.members import (
    canonical_member_id, clean_goal_set, dob_not_past, email_error, member_id_for_seq,
    name_error, normalise_email, trim_name, utc_date,
)

__all__ = [
    "canonical_member_id", "clean_goal_set", "dob_not_past", "email_error", "is_blank", "java_trim",
    "member_id_for_seq", "name_error", "normalise_email", "python_strip", "trim_name", "utc_date", "utf16_units",
]
