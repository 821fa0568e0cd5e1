"""Conversation windows, intent extraction and chat intake."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from memberflow import jobs
from memberflow.operators import conversations as C
from memberflow.plans import chat, intents
from memberflow.sources.tables import read_table

STRIP = "".join(chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
                                  *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def python_context(rows):
    convs = {}
    for r in rows:
        convs.setdefault(r["conv_id"], {})[r["turn"]] = r
    out = {}
    for conv, turns in convs.items():
        history = []
        for turn in sorted(turns):
            r = turns[turn]
            user = r["role"] == "user"
            text = r["text"].strip(STRIP) if user else r["text"]
            if user and (text == "" or text.lower() == "exit"):
                break
            history.append(("model" if r["role"] == "assistant" else "user", text))
            if user:
                out[(conv, turn)] = list(history)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conversation_context_matches_python(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    rows = [r.asDict() for r in read_table(spark, tables, "chat_turns").collect()]
    want = python_context(rows)
    got = {(r["conv_id"], r["turn"]): [(h["role"], h["text"]) for h in r["history"]]
           for r in jobs.conversation_context(spark, tables).collect()}
    assert got == want


def test_rules_extractor_carries_facts_forward(spark):
    # Made-up chat turns for the test.
    turns = spark.createDataFrame([
        (1, 0, "user", "Hi, my name is Priya Shah."),
        (1, 1, "assistant", "I still need your email, goals before I can register you."),
        (1, 2, "user", "  priya@example.com and I want to get stronger "),
        (1, 3, "user", "also sleep better. I was born 1990/4/12"),
        (1, 4, "user", "EXIT"),
        (1, 5, "user", "my name is Someone Else"),
        (2, 1, "user", "I'd like to eat healthier"),
        (3, 1, "user", "Hello There"),
        (3, 2, "user", "  Kezuwen Zulota "),
    ], "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["turn"]): r.asDict() for r in C.extract_intents_by_rules(turns).collect()}
    assert set(got) == {(1, 0), (1, 2), (1, 3), (2, 1), (3, 1), (3, 2)}
    assert got[(3, 1)]["full_name"] is None
    assert got[(3, 2)]["full_name"] == "Kezuwen Zulota"
    assert got[(1, 0)]["full_name"] == "Priya Shah"
    assert got[(1, 0)]["missing_info"] == ["email", "goals"]
    assert got[(1, 2)]["email"] == "priya@example.com"
    assert got[(1, 2)]["goals"] == ["BUILD_STRENGTH"]
    assert got[(1, 3)]["goals"] == ["SLEEP_BETTER", "BUILD_STRENGTH"]
    assert got[(1, 3)]["date_of_birth"] == "1990-04-12"
    assert got[(1, 3)]["missing_info"] == []
    assert got[(2, 1)]["goals"] == ["EAT_WELL"]
    assert got[(2, 1)]["missing_info"] == ["full_name", "email"]
    first = {r["conv_id"]: r["turn"] for r in C.first_complete_intents(C.extract_intents_by_rules(turns)).collect()}
    assert first == {1: 2}
    follow = {(r["conv_id"], r["turn"]): r["followup"] for r in C.followups(C.extract_intents_by_rules(turns))
              .collect()}
    assert follow[(2, 1)] == "I still need your full_name, email before I can register you."


def test_model_hook_validates_answers(spark):
    # A stub model with made-up answers: one complete, one with an unknown goal and a bad date, one not JSON.
    answers = {
        1: {"full_name": "Ada Lovelace", "email": "ada@example.com", "goals": ["MOVE_MORE", "SLEEP_BETTER"],
            "date_of_birth": "1815-12-10"},
        2: {"full_name": "", "email": "x@example.com", "goals": ["FLY"], "date_of_birth": "12/10/1815"},
    }

    def stub(histories):
        out = []
        for h in histories:
            conv = int(h[0]["text"])
            if conv == 4:
                out.append("{'full_name': 'Single Quotes', 'email': 'sq@example.com', 'goals': ['EAT_WELL']}")
            else:
                out.append(json.dumps(answers[conv]) if conv in answers else "not json")
        return out

    turns = spark.createDataFrame([(1, 0, "user", "1"), (2, 0, "user", "2"), (3, 0, "user", "3"),
                                   (4, 0, "user", "4")],
                                  "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r.asDict() for r in
           C.extract_intents_with_model(C.conversation_context(turns), stub).collect()}
    assert got[1]["goals"] == ["SLEEP_BETTER", "MOVE_MORE"] and got[1]["missing_info"] == []
    assert got[2]["goals"] == [] and got[2]["date_of_birth"] is None
    assert got[2]["missing_info"] == ["full_name", "goals"]
    assert got[3]["missing_info"] == ["full_name", "email", "goals"]
    assert got[4]["missing_info"] == ["full_name", "email", "goals"]


def test_chat_intake_end_to_end(spark, small):
    turns = read_table(spark, small, "chat_turns")
    store = read_table(spark, small, "member_store")
    out = chat.chat_intake(turns, store, C.keyword_model,
                           F.lit(dt.datetime(2026, 7, 3, tzinfo=dt.timezone.utc)).cast("timestamp"))
    rows = [r.asDict() for r in out.collect()]
    convs = [r["conv_id"] for r in rows]
    assert len(convs) == len(set(convs))
    for r in rows:
        if r["state"] == "completed":
            assert r["member_id"] and r["member_status"] == "ONBOARDED" and r["error_code"] is None
        elif r["state"] == "needs_followup":
            assert r["followup"].startswith("I still need your ")
        else:
            assert r["state"] == "failed" and r["error_code"]
    assert any(r["state"] == "completed" for r in rows)


def test_intent_messages_and_stranded(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    tasks = jobs._tasks(spark, tables).collect()
    msgs = {r["seq"]: r["message"] for r in jobs.intent_task_messages(spark, tables).collect()}
    for t in tasks:
        m = msgs[t["seq"]]
        if t["state"] == "completed":
            assert m.startswith("Welcome, ") and f"Member {t['member_id']} is now ONBOARDED. Goals: " in m
        elif t["error_code"] == "INTENT_MALFORMED":
            assert m.startswith("Expected a JSON onboarding intent, got: ")
        elif t["error_code"] == "INTENT_INCOMPLETE":
            assert m.startswith("Onboarding intent is missing required field(s): ")
        else:
            status = "409" if t["error_code"] == "EMAIL_TAKEN" else "400"
            assert m.startswith(f"Membership API rejected the request ({status}): ")
    stranded = {r["seq"]: r.asDict() for r in jobs.stranded_intent_members(spark, tables).collect()}
    by_email = {}
    for t in tasks:
        if t["error_code"] == "EMAIL_TAKEN":
            by_email.setdefault(t["email_norm"], []).append(t["seq"])
    for t in tasks:
        if t["state"] == "failed" and t["member_id"] is not None:
            later = [s for s in by_email.get(t["email_norm"], []) if s > t["seq"]]
            assert stranded[t["seq"]]["retries"] == len(later)
            assert stranded[t["seq"]]["error_code"] == t["error_code"]
    assert len(stranded) == sum(1 for t in tasks if t["state"] == "failed" and t["member_id"] is not None)


def test_python_repr_quoting(spark):
    df = spark.createDataFrame([("a'b",), ('say "hi"',), ("back\\slash\n",), ("it's \"x\"",)], "s string")
    got = [r[0] for r in df.select(intents.python_repr(F.col("s"))).collect()]
    assert got == [repr("a'b"), repr('say "hi"'), repr("back\\slash\n"), repr("it's \"x\"")]


def test_whole_names_and_goals_of_any_catalog(spark):
    # Made-up chat turns for the test.
    turns = spark.createDataFrame([
        (1, 0, "user", "My name is Maria de la Cruz and I walk a lot"),
        (2, 0, "user", "call me Ana Bea Cleo Dora Eva Fay please"),
        (3, 0, "user", "my name is Priya Shah, priya@example.com"), (3, 1, "user", "Exercise"), (3, 2, "user", "Tuesday"),
        (4, 0, "user", "I want to drink water"),
    ], "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.turn): r for r in C.extract_intents_by_rules(turns, ("MOVE_MORE", "DRINK_WATER")).collect()}
    assert got[1, 0].full_name == "Maria de la Cruz"
    assert got[2, 0].full_name == "Ana Bea Cleo Dora Eva Fay"
    assert got[3, 2].full_name == "Priya Shah" and got[3, 2].goals == ["MOVE_MORE"]
    assert got[4, 0].goals == ["DRINK_WATER"]
    assert all(r.goals == [] for r in C.extract_intents_by_rules(turns, ()).collect())
    model = [json.loads(a)["full_name"] for a in C.keyword_model([[{"role": "user", "text": t.text}] for t in turns.take(3)])]
    assert model == ["Maria de la Cruz", "Ana Bea Cleo Dora Eva Fay", "Priya Shah"]


def test_chat_intake_writes_members_and_events(spark, small):
    out = jobs.run_chat_intake(spark, small, jobs.new_work_dir(spark, "test-chat"))
    made = {r.member_id: r.member_status for r in out["outcomes"].filter("member_id is not null").collect()}
    members = {r.id: r.status for r in out["members"].collect()}
    assert made and {k: members[k] for k in made} == made
    assert out["members"].count() == read_table(spark, small, "member_store").count() + len(made)
    assert out["events"].count() == len(made) + sum(s == "ONBOARDED" for s in made.values())
