"""Load, write and export the stored member table.

The store keeps goals as one comma-joined string.  Loading re-validates every
row, as the service does when it reads a member, but a bad row is set aside
with its reason instead of failing the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.functions.members import (
    canonical_member_id, clean_goal_set, email_error, goals_unknown, name_error, normalise_email, trim_name,
)
from memberflow.functions.messages import utc_instant_text
from memberflow.functions.text import is_blank, java_trim
from memberflow.schemas import GOAL_CODES, MEMBER_COLUMNS, MEMBER_STATUSES, MEMBER_STORE

#: Columns of a loaded member: the flat layout with goals as an array, plus the problem.
LOADED_COLUMNS = MEMBER_COLUMNS + ["problem"]


def goal_tokens(goals_text: Column) -> Column:
    """Split stored goals on ',', trim each token of U+0000 to U+0020, drop empty tokens."""
    return F.filter(F.transform(F.split(goals_text, ","), lambda t: java_trim(t)), lambda t: t != "")


def has_profile(goals_text: Column) -> Column:
    """A stored row has a profile iff its goals are neither null nor whitespace only."""
    return ~is_blank(goals_text)


def stored_row_problem(as_of: Column, codes: Sequence[str] = GOAL_CODES) -> Column:
    """What keeps a stored row from being a member, or null.

    The first of GOAL_UNKNOWN, GOALS_EMPTY, DOB_NOT_PAST, ID_INVALID,
    EMAIL_BLANK, EMAIL_INVALID, NAME_BLANK, NAME_TOO_LONG and STATUS_UNKNOWN
    that applies.  Status is never compared with the profile.
    """
    profile = has_profile(F.col("goals"))
    tokens = goal_tokens(F.col("goals"))
    return F.coalesce(
        F.when(profile & goals_unknown(tokens, codes), F.lit("GOAL_UNKNOWN")),
        F.when(profile & (F.size(tokens) == 0), F.lit("GOALS_EMPTY")),
        F.when(profile & F.col("date_of_birth").isNotNull() & (F.col("date_of_birth") >= as_of),
               F.lit("DOB_NOT_PAST")),
        F.when(canonical_member_id(F.col("id")).isNull(), F.lit("ID_INVALID")),
        email_error(F.col("email")),
        name_error(F.col("full_name")),
        F.when(~F.coalesce(F.col("status").isin(*MEMBER_STATUSES), F.lit(False)), F.lit("STATUS_UNKNOWN")),
    )


def load_members(store: DataFrame, as_of: Column, codes: Sequence[str] = GOAL_CODES) -> DataFrame:
    """Parse goals and re-validate every stored row; ``problem`` is that of :func:`stored_row_problem`."""
    profile = has_profile(F.col("goals"))
    tokens = goal_tokens(F.col("goals"))
    return store.select(
        "id",
        normalise_email(F.col("email")).alias("email"),
        trim_name(F.col("full_name")).alias("full_name"),
        "status",
        F.when(profile, clean_goal_set(tokens, codes)).otherwise(F.array().cast("array<string>")).alias("goals"),
        F.when(profile, F.col("date_of_birth")).alias("date_of_birth"),
        "registered_at", "onboarded_at",
        stored_row_problem(as_of, codes).alias("problem"),
    )


def clean_members(loaded: DataFrame) -> DataFrame:
    """Loaded members without a problem."""
    return loaded.filter(F.col("problem").isNull()).drop("problem")


def corrupt_members(loaded: DataFrame) -> DataFrame:
    """Loaded rows set aside, with their reason."""
    return loaded.filter(F.col("problem").isNotNull())


#: Text layouts keep instants to the microsecond, with their offset.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_member_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a flat member table (Parquet, CSV with a header, or JSON lines) with the fixed schema."""
    reader = spark.read.schema(MEMBER_STORE)
    if fmt in ("csv", "json"):
        reader = reader.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    if fmt == "csv":
        return reader.option("header", "true").option("multiLine", "true").csv(path)
    return reader.format(fmt).load(path)


def to_flat(members: DataFrame) -> DataFrame:
    """The stored layout of clean members: goals joined by ',' in the fixed order, null without goals."""
    goals = F.when(F.size(F.col("goals")) > 0, F.array_join(F.col("goals"), ","))
    return members.select(
        "id", "email", "full_name", "status", goals.alias("goals"),
        F.when(goals.isNotNull(), F.col("date_of_birth")).alias("date_of_birth"),
        "registered_at", "onboarded_at",
    )


def write_members_flat(members_flat: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a flat member table, replacing what was at ``path``."""
    writer = members_flat.select(*MEMBER_COLUMNS).write.mode("overwrite")
    if fmt in ("csv", "json"):
        writer = writer.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)


def write_members_jdbc(members_flat: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                       mode: str = "append") -> None:
    """Store a flat member table in a relational database over JDBC."""
    members_flat.select(*MEMBER_COLUMNS).write.jdbc(url, table, mode=mode, properties=properties or {})


def read_members_jdbc(spark: SparkSession, url: str, table: str,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Read a flat member table over JDBC and cast it to the fixed schema."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MEMBER_STORE.fields])


def member_json(members: DataFrame) -> DataFrame:
    """One compact camel-case JSON document per member, with nulls written out.

    ``members`` are loaded members (goals as an array).  Instants are UTC
    text with 0, 3 or 6 fraction digits.
    """
    def text(c: Column) -> Column:
        return F.coalesce(F.to_json(F.array(c)).substr(F.lit(2), F.length(F.to_json(F.array(c))) - 2), F.lit("null"))

    def quoted(c: Column) -> Column:
        return F.when(c.isNull(), F.lit("null")).otherwise(text(c))

    goals = F.to_json(F.coalesce(F.col("goals"), F.array().cast("array<string>")))
    dob = F.date_format(F.col("date_of_birth"), "yyyy-MM-dd")
    doc = F.concat(
        F.lit('{"id":'), quoted(F.col("id")),
        F.lit(',"email":'), quoted(F.col("email")),
        F.lit(',"fullName":'), quoted(F.col("full_name")),
        F.lit(',"status":'), quoted(F.col("status")),
        F.lit(',"goals":'), goals,
        F.lit(',"dateOfBirth":'), quoted(dob),
        F.lit(',"registeredAt":'), quoted(utc_instant_text(F.col("registered_at"))),
        F.lit(',"onboardedAt":'), quoted(utc_instant_text(F.col("onboarded_at"))),
        F.lit("}"),
    )
    return members.select("id", doc.alias("json"))


def write_json_lines(docs: DataFrame, path: str) -> None:
    """Write one JSON document per line."""
    docs.select("json").write.mode("overwrite").text(path)
