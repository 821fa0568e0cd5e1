"""Chat transcripts: per-turn history, sessions and intent extraction.

A conversation is the rows of one ``conv_id`` ordered by ``turn``.  User text
is stripped of Unicode whitespace; the first user turn that is empty or
``exit`` (any case) ends the session, and it and every later turn are
ignored.  Roles are mapped to what a language model expects: ``assistant``
becomes ``model`` and every other role ``user``.

All per-conversation work is a window partitioned by ``conv_id`` and ordered
by ``turn`` with a running frame, which Spark evaluates incrementally in one
sorted pass.  Per-turn history is quadratic in the conversation length by
definition; the rule-based extractor avoids it by matching each turn once and
carrying values forward.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.functions.members import goal_codes_array
from memberflow.functions.messages import followup_question
from memberflow.functions.text import python_strip
from memberflow.schemas import GOAL_CODES
from memberflow.sources.tables import distinct_commands

HISTORY_TYPE = T.ArrayType(T.StructType([T.StructField("role", T.StringType()),
                                         T.StructField("text", T.StringType())]))

#: Intent fields a language model answers with, checked on the way in.
INTENT_SCHEMA = T.StructType([
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("goals", T.ArrayType(T.StringType())),
    T.StructField("date_of_birth", T.StringType()),
    T.StructField("missing_info", T.ArrayType(T.StringType())),
])


def _conversation_window() -> Window:
    return Window.partitionBy("conv_id").orderBy("turn")


def _running() -> Window:
    return _conversation_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def session_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with stripped user text and the session-stop rule applied.

    Returns every distinct turn with ``is_user``, ``text`` (stripped for user
    turns), ``model_role``, ``stops`` (this user turn ends the session) and
    ``after_stop`` (this turn is the stop or comes after it).
    """
    t = distinct_commands(turns, ["conv_id", "turn"])
    is_user = F.col("role") == "user"
    text = F.when(is_user, python_strip(F.col("text"))).otherwise(F.col("text"))
    stops = is_user & ((text == "") | (F.lower(text) == "exit"))
    staged = t.select("conv_id", "turn", "role", is_user.alias("is_user"), text.alias("text"),
                      F.when(F.col("role") == "assistant", F.lit("model")).otherwise(F.lit("user")).alias("model_role"),
                      F.coalesce(stops, F.lit(False)).alias("stops"))
    return staged.withColumn("after_stop", F.max(F.col("stops").cast("int")).over(_running()) > 0)


def conversation_context(turns: DataFrame) -> DataFrame:
    """For each user turn before the session stop: the history up to and including it."""
    kept = session_turns(turns).filter(~F.col("after_stop"))
    history = F.collect_list(F.struct(F.col("model_role").alias("role"), F.col("text").alias("text")))
    with_history = kept.withColumn("history", history.over(_running()))
    return with_history.filter(F.col("is_user")).select("conv_id", "turn", "history")


def conversation_sessions(turns: DataFrame) -> DataFrame:
    """Per conversation: counted user turns, the stop turn, ignored turns and total turns.

    The stop turn per conversation is a grouped ``min`` (partially
    aggregated), joined back by ``conv_id`` (one row per conversation on the
    build side) and counted with a second grouped aggregation, so a very long
    conversation is never gathered in one task.
    """
    staged = session_turns_flat(turns)
    stops = (staged.groupBy("conv_id")
             .agg(F.min(F.when(F.col("stops"), F.col("turn"))).alias("stop_turn")))
    j = staged.join(stops, "conv_id")
    before = F.col("stop_turn").isNull() | (F.col("turn") < F.col("stop_turn"))
    return (j.groupBy("conv_id")
            .agg(F.count_if(F.col("is_user") & before).alias("user_turns"),
                 F.first("stop_turn").alias("stop_turn"),
                 F.count_if(F.col("stop_turn").isNotNull() & (F.col("turn") > F.col("stop_turn")))
                 .alias("ignored_turns"),
                 F.count("*").alias("total_turns"))
            .select("conv_id", F.col("user_turns").cast("bigint"), "stop_turn",
                    F.col("ignored_turns").cast("bigint"), F.col("total_turns").cast("bigint")))


def session_turns_flat(turns: DataFrame) -> DataFrame:
    """Distinct turns with the stop rule, without any window."""
    t = distinct_commands(turns, ["conv_id", "turn"])
    is_user = F.col("role") == "user"
    text = F.when(is_user, python_strip(F.col("text"))).otherwise(F.col("text"))
    stops = F.coalesce(is_user & ((text == "") | (F.lower(text) == "exit")), F.lit(False))
    return t.select("conv_id", "turn", is_user.alias("is_user"), stops.alias("stops"))


# ---------------------------------------------------------------------------
# Rule-based extraction

#: Email addresses inside free text.
EMAIL_IN_TEXT = r"[\p{L}\p{N}._%+\-]+@[\p{L}\p{N}\-]+(?:\.[\p{L}\p{N}\-]+)*\.\p{L}{2,}"
#: Dates written year first: 1990-04-12, 1990/4/12, 1990.04.12.
DATE_IN_TEXT = r"\b((?:19|20)[0-9]{2})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})\b"
#: Lower-case words inside names, as in "Maria de la Cruz".
NAME_PARTICLES = "de|del|della|di|da|do|dos|das|du|la|le|van|von|der|den|ter|ten|bin|bint|ibn|al|el|af|av|zu|zur"
#: A name introduced by a phrase: capitalised words, with particles before any of them.
_NAME_WORD = r"[\p{Lu}\p{Lt}\p{Lo}][\p{L}\p{M}'\-]*"
_PARTICLES = rf"(?:(?:{NAME_PARTICLES})\s+)*"
_NOT_A_NAME = r"(?!(?:Write|Email|E-mail|DOB|Name|My|I|Thanks|Please)\b)"
NAME_IN_TEXT = (r"(?:[Mm]y name is|[Nn]ame:|[Nn]ame is|I'm|I am|[Cc]all me|[Tt]his is)\s+"
                rf"({_PARTICLES}{_NOT_A_NAME}{_NAME_WORD}(?:\s+{_PARTICLES}{_NOT_A_NAME}{_NAME_WORD})*)")

#: A turn that is nothing but a name, as when answering "your name?".
_GREETING = r"(?!(?i:hi|hello|hey|yo|thanks|thank|ok|okay|sure|yes|no|exit|bye|good|great)\b)"
BARE_NAME = rf"\A{_GREETING}({_PARTICLES}{_NAME_WORD}(?:\s+{_PARTICLES}{_NAME_WORD})+)\z"

#: Plain-language phrases for each goal code (matched on lower-cased text).
GOAL_PHRASES = {
    "SLEEP_BETTER": r"sleep|insomnia|rest better|sleep[ _]better",
    "MOVE_MORE": r"move more|moving|exercise|walk|active|cardio|run more|move[ _]more",
    "EAT_WELL": r"eat|diet|nutrition|healthier food|eat[ _]well",
    "STRESS_LESS": r"stress|relax|calm|anxiety|anxious|stress[ _]less",
    "BUILD_STRENGTH": r"strength|stronger|muscle|lift weights|build[ _]strength",
}


def goal_phrases(code: str) -> str:
    """The phrases of a goal code; a code without any is found by its own words."""
    return GOAL_PHRASES.get(code) or re.escape(code.lower()).replace("_", "[ _]")


def extract_turn_facts(text: Column, codes: Sequence[str] = GOAL_CODES) -> dict[str, Column]:
    """Facts stated in one user turn: email, ISO birth date, goal flags, and a name, introduced or standing alone.

    A turn that states a goal is never a name standing alone.
    """
    email = F.nullif(F.regexp_extract(text, EMAIL_IN_TEXT, 0), F.lit(""))
    y, m, d = (F.regexp_extract(text, DATE_IN_TEXT, i) for i in (1, 2, 3))
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    dob = F.when((y != "") & F.try_to_date(iso, "yyyy-MM-dd").isNotNull(), iso)
    lowered = F.lower(text)
    goals = {f"goal_{code}": lowered.rlike(rf"\b(?:{goal_phrases(code)})") for code in codes}
    states_goal = reduce(or_, goals.values(), F.lit(False))
    return {"email": email, "date_of_birth": dob,
            "introduced": F.nullif(F.regexp_extract(text, NAME_IN_TEXT, 1), F.lit("")),
            "bare": F.when(~states_goal, F.nullif(F.regexp_extract(text, BARE_NAME, 1), F.lit(""))), **goals}


def missing_fields(full_name: Column, email: Column, goals: Column) -> Column:
    """Required fields still missing, in the order full_name, email, goals."""
    return F.array_compact(F.array(
        F.when(full_name.isNull() | (full_name == ""), F.lit("full_name")),
        F.when(email.isNull() | (email == ""), F.lit("email")),
        F.when(goals.isNull() | (F.size(goals) == 0), F.lit("goals"))))


def extract_intents_by_rules(turns: DataFrame, codes: Sequence[str] = GOAL_CODES) -> DataFrame:
    """The intent after each user turn, from fixed text rules.

    Each user turn is matched once; the latest email, name and birth date
    carry forward (an introduced name before one that stood alone) and goals accumulate, with running window aggregates.
    Returns ``conv_id, turn, full_name, email, goals, date_of_birth,
    missing_info``.  The rules are simpler than a language model and only
    find what is stated plainly.
    """
    kept = session_turns(turns).filter(~F.col("after_stop") & F.col("is_user"))
    facts = extract_turn_facts(F.col("text"), codes)
    staged = kept.select("conv_id", "turn", *[c.alias(n) for n, c in facts.items()])
    w = _running()
    carried = staged.select(
        "conv_id", "turn",
        F.coalesce(F.last("introduced", ignorenulls=True).over(w),
                   F.last("bare", ignorenulls=True).over(w)).alias("full_name"),
        F.last("email", ignorenulls=True).over(w).alias("email"),
        F.last("date_of_birth", ignorenulls=True).over(w).alias("date_of_birth"),
        *[F.max(F.col(f"goal_{c}").cast("int")).over(w).alias(f"goal_{c}") for c in codes],
    )
    goals = F.array_compact(F.array(*[F.when(F.col(f"goal_{c}") > 0, F.lit(c)) for c in codes]).cast("array<string>"))
    return (carried.withColumn("goals", goals)
            .select("conv_id", "turn", "full_name", "email", "goals", "date_of_birth",
                    missing_fields(F.col("full_name"), F.col("email"), F.col("goals")).alias("missing_info")))


# ---------------------------------------------------------------------------
# Model-based extraction

#: A language model: given conversation histories (lists of {"role", "text"}),
#: return one JSON answer per history in the shape of ``INTENT_SCHEMA``.
IntentModel = Callable[[list[list[dict]]], list[str]]


def extract_intents_with_model(context: DataFrame, model: IntentModel,
                               codes: Sequence[str] = GOAL_CODES) -> DataFrame:
    """Run a caller's language model on each history and validate the answers.

    ``context`` is :func:`conversation_context` output.  The model runs in
    Python workers over Arrow batches (``mapInPandas``), one call per batch of
    histories; its answers are parsed with the intent schema, unknown goal
    codes are dropped, and ``missing_info`` is recomputed from the fields
    rather than trusted.  A malformed answer leaves every field empty.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            histories = [[{"role": h["role"], "text": h["text"]} for h in hist] for hist in batch["history"]]
            answers = model(histories) if histories else []
            yield pd.DataFrame({"conv_id": batch["conv_id"], "turn": batch["turn"], "answer": answers})

    answered = context.select("conv_id", "turn", "history").mapInPandas(
        run, schema="conv_id long, turn long, answer string")
    # Only strict JSON objects count as answers; anything else leaves every field empty.
    strict = F.coalesce(F.schema_of_variant(F.try_parse_json(F.col("answer"))).startswith("OBJECT"), F.lit(False))
    parsed = answered.withColumn("intent", F.when(strict, F.from_json(F.col("answer"), INTENT_SCHEMA)))
    known = goal_codes_array(codes)
    goals = F.filter(F.coalesce(F.col("intent.goals"), F.array().cast("array<string>")),
                     lambda g: g.isNotNull() & F.array_contains(known, g))
    ordered = F.filter(known, lambda c: F.array_contains(goals, c))
    dob = F.col("intent.date_of_birth")
    staged = parsed.select(
        "conv_id", "turn",
        F.nullif(F.col("intent.full_name"), F.lit("")).alias("full_name"),
        F.nullif(F.col("intent.email"), F.lit("")).alias("email"),
        ordered.alias("goals"),
        F.when(F.try_to_date(dob, "yyyy-MM-dd").isNotNull() & dob.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
               dob).alias("date_of_birth"))
    return staged.withColumn("missing_info", missing_fields(F.col("full_name"), F.col("email"), F.col("goals")))


def keyword_model(histories: list[list[dict]]) -> list[str]:
    """An offline stand-in for a hosted model: plain keyword rules over the user turns.

    It answers in the model's JSON format, so it can drive
    :func:`extract_intents_with_model` where no model is reachable.
    """
    email_re = re.compile(r"[\w.%+\-]+@[\w\-]+(?:\.[\w\-]+)*\.[^\W\d_]{2,}")
    date_re = re.compile(r"\b((?:19|20)\d{2})[-/.](\d{1,2})[-/.](\d{1,2})\b")
    name_re = re.compile(r"(?:[Mm]y name is|[Nn]ame:|I'm|I am|[Cc]all me)\s+"
                         rf"({_PARTICLES}[A-Z][\w'\-]*(?:\s+{_PARTICLES}[A-Z][\w'\-]*)*)")
    answers = []
    for history in histories:
        intent = {"full_name": None, "email": None, "goals": [], "date_of_birth": None}
        for turn in history:
            if turn["role"] != "user":
                continue
            text = turn["text"]
            if m := email_re.search(text):
                intent["email"] = m.group(0)
            if m := date_re.search(text):
                intent["date_of_birth"] = f"{m.group(1)}-{int(m.group(2)):02d}-{int(m.group(3)):02d}"
            if m := name_re.search(text):
                intent["full_name"] = m.group(1)
            low = text.lower()
            for code, phrases in GOAL_PHRASES.items():
                if re.search(rf"\b(?:{phrases})", low) and code not in intent["goals"]:
                    intent["goals"].append(code)
        answers.append(json.dumps(intent))
    return answers


# ---------------------------------------------------------------------------
# Routing


def first_complete_intents(intents: DataFrame) -> DataFrame:
    """Per conversation, the first intent with nothing missing (one member per conversation).

    The first turn is a grouped ``min(turn)`` (a hash aggregate), and its row
    is taken back with a semi-join on ``(conv_id, turn)``, a unique key.
    """
    complete = intents.filter(F.size("missing_info") == 0)
    firsts = complete.groupBy("conv_id").agg(F.min("turn").alias("turn"))
    return (complete.join(firsts, ["conv_id", "turn"], "left_semi")
            .select("conv_id", "turn", "full_name", "email", "goals", "date_of_birth"))


def followups(intents: DataFrame) -> DataFrame:
    """The follow-up question for each user turn whose intent is incomplete."""
    return (intents.filter(F.size("missing_info") > 0)
            .select("conv_id", "turn", "missing_info", followup_question(F.col("missing_info")).alias("followup")))


def intent_body(full_name: Column, email: Column, goals: Column, date_of_birth: Column) -> Column:
    """An intent as the agent message body: JSON with the four fields, nulls written out."""
    return F.to_json(F.struct(full_name.alias("full_name"), email.alias("email"), goals.alias("goals"),
                              date_of_birth.alias("date_of_birth")), {"ignoreNullFields": "false"})


def intent_bodies(complete: DataFrame) -> DataFrame:
    """Complete intents as agent messages: JSON bodies in the intent-message layout."""
    body = intent_body(F.col("full_name"), F.col("email"), F.col("goals"), F.col("date_of_birth"))
    return complete.select("conv_id", "turn", body.alias("body"))


def route_intents(parsed: DataFrame) -> DataFrame:
    """Ready intents and ones needing a follow-up, from parsed intent messages."""
    usable = parsed.filter(F.col("error_code").isNull() | (F.col("error_code") == "INTENT_INCOMPLETE"))
    ready = F.size("missing_info") == 0
    return usable.select("seq", ready.alias("ready"),
                         F.when(~ready, followup_question(F.col("missing_info"))).alias("followup"))

