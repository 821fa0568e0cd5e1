"""Chat intake end to end: transcripts in, members out.

Per conversation: build the history of each user turn, extract an intent
from it (with a caller's language model), follow up while required fields
are missing, and hand the first complete intent on as an agent task that
registers and onboards the member.  Transcripts have no clock or command
order, so each task takes ``seq`` from ``conv_id`` and ``ts`` from an
``as_of`` instant, and its member ids use their own namespace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.operators import conversations as C
from memberflow.plans.intents import intent_tasks
from memberflow.schemas import GOAL_CODES

#: Id namespace of members created from chat transcripts.
CHAT_NAMESPACE = "chat:"


def chat_intake(turns: DataFrame, store: DataFrame, model: C.IntentModel, as_of: Column,
                codes: Sequence[str] = GOAL_CODES, namespace: str = CHAT_NAMESPACE) -> DataFrame:
    """One row per conversation: its task result, or the follow-up still pending.

    Columns: ``conv_id, turn, state, member_id, member_status, error_code,
    followup``.  ``state`` is 'completed' or 'failed' for a handed-on intent,
    'needs_followup' when no user turn gave a complete intent.  The model's
    intents are read twice; pass them through :func:`intake_from_intents`
    after materialising them to run the model once.
    """
    intents = C.extract_intents_with_model(C.conversation_context(turns), model, codes)
    return intake_from_intents(intents, store, as_of, codes, namespace)


def intake_tasks(complete: DataFrame, store: DataFrame, as_of: Column, codes: Sequence[str] = GOAL_CODES,
                 namespace: str = CHAT_NAMESPACE) -> DataFrame:
    """The agent task of each conversation's complete intent; ``seq`` is the conversation."""
    messages = complete.select(
        F.col("conv_id").alias("seq"), as_of.alias("ts"),
        F.concat(F.lit("chat-"), F.col("conv_id").cast("string")).alias("task_id"),
        C.intent_body(F.col("full_name"), F.col("email"), F.col("goals"), F.col("date_of_birth")).alias("body"))
    return intent_tasks(messages, store, codes, namespace)


def intake_outcomes(intents: DataFrame, complete: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per conversation: its task's result, or its last follow-up."""
    done = tasks.withColumnRenamed("seq", "conv_id").join(complete.select("conv_id", "turn"), "conv_id").select(
        "conv_id", "turn", "state", "member_id", "member_status", "error_code",
        F.lit(None).cast("string").alias("followup"))
    open_turns = C.followups(intents).join(complete.select("conv_id"), "conv_id", "left_anti")
    last = open_turns.groupBy("conv_id").agg(F.max("turn").alias("turn"))
    pending = (open_turns.join(last, ["conv_id", "turn"], "left_semi")
               .select("conv_id", "turn", F.lit("needs_followup").alias("state"),
                       F.lit(None).cast("string").alias("member_id"), F.lit(None).cast("string").alias("member_status"),
                       F.lit(None).cast("string").alias("error_code"), "followup"))
    return done.unionByName(pending)


def intake_from_intents(intents: DataFrame, store: DataFrame, as_of: Column, codes: Sequence[str] = GOAL_CODES,
                        namespace: str = CHAT_NAMESPACE) -> DataFrame:
    """The intake after extraction: hand on first complete intents, follow up on the rest."""
    complete = C.first_complete_intents(intents)
    return intake_outcomes(intents, complete, intake_tasks(complete, store, as_of, codes, namespace))
