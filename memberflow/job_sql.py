"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes what the job of the same name in :mod:`memberflow.jobs`
returns, over the tables registered as views under their own names, with
the default parameters.  They state the rules a second time, in another
engine, so the tests can compare the two.  UTC dates come from epoch
microseconds, so no session time zone is involved; DuckDB's ``lower`` maps U+0130 to a
plain ``i``, so that letter is first spelled as Unicode's full lower-case
mapping (``i`` followed by U+0307).
"""

from __future__ import annotations

GOALS_SQL = "['SLEEP_BETTER', 'MOVE_MORE', 'EAT_WELL', 'STRESS_LESS', 'BUILD_STRENGTH']"
AS_OF_SQL = "DATE '2026-07-03'"

_TRIM = r"\A[\x{0}-\x{20}]+|[\x{0}-\x{20}]+\z"
_BLANK = r"[\x{9}-\x{D}\x{1C}-\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*"
_SHAPE = r"[^@ \t\n\x{B}\f\r]+@[^@ \t\n\x{B}\f\r]+\.[^@ \t\n\x{B}\f\r]+"
_UUID = r"[0-9a-fA-F]{1,8}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,12}"


def trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '{_TRIM}', '', 'g')"


def norm_email_sql(c: str) -> str:
    return f"lower(replace({trim_sql(c)}, chr(304), 'i' || chr(775)))"


def blank_sql(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '{_BLANK}'))"


def email_error_sql(c: str) -> str:
    return (f"CASE WHEN {blank_sql(c)} THEN 'EMAIL_BLANK' "
            f"WHEN NOT regexp_full_match({norm_email_sql(c)}, '{_SHAPE}') THEN 'EMAIL_INVALID' END")


def utf16_sql(c: str) -> str:
    return f"(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def name_error_sql(c: str) -> str:
    t = trim_sql(c)
    return (f"CASE WHEN {blank_sql(c)} OR {t} = '' THEN 'NAME_BLANK' "
            f"WHEN {utf16_sql(t)} > 120 THEN 'NAME_TOO_LONG' END")


def field_error_sql(email: str, name: str) -> str:
    return (f"coalesce({email_error_sql(email)}, {name_error_sql(name)}, "
            f"CASE WHEN length({norm_email_sql(email)}) > 320 THEN 'EMAIL_TOO_LONG' END)")


def uuid_of_hex_sql(h: str) -> str:
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")


def member_id_sql(seq: str) -> str:
    return uuid_of_hex_sql(f"md5('member:' || CAST({seq} AS VARCHAR))")


def canon_sql(c: str) -> str:
    parts = " || '-' || ".join(f"lpad(lower(split_part({c}, '-', {i + 1})), {w}, '0')"
                               for i, w in enumerate((8, 4, 4, 4, 12)))
    return f"CASE WHEN regexp_full_match({c}, '{_UUID}') THEN {parts} END"


def goals_unknown_sql(g: str) -> str:
    return f"coalesce(len(list_filter({g}, lambda x: x IS NULL OR NOT list_contains({GOALS_SQL}, x))) > 0, false)"


def goals_clean_sql(g: str) -> str:
    return f"list_filter({GOALS_SQL}, lambda c: coalesce(list_contains({g}, c), false))"


def utc_date_sql(ts: str) -> str:
    """The UTC calendar date of an instant, from epoch microseconds (no session time zone involved)."""
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"


SIGNUPS = "(SELECT DISTINCT seq, ts, email, full_name FROM signup_requests)"
ONBOARDS = "(SELECT DISTINCT seq, ts, member_id, goals, date_of_birth FROM onboarding_requests)"

CLEAN_SIGNUP_EMAILS_SQL = f"""
SELECT seq, {norm_email_sql('email')} AS email_norm, {email_error_sql('email')} AS error_code
FROM {SIGNUPS} s
"""

CLEAN_SIGNUP_NAMES_SQL = f"""
SELECT seq, {trim_sql('full_name')} AS name_trim, CAST({utf16_sql(trim_sql('full_name'))} AS INTEGER) AS length_units,
       {name_error_sql('full_name')} AS error_code
FROM {SIGNUPS} s
"""

CANONICAL_MEMBER_IDS_SQL = f"""
SELECT seq, {canon_sql('member_id')} AS member_id_canon,
       CASE WHEN {canon_sql('member_id')} IS NULL THEN 'ID_INVALID' END AS error_code
FROM {ONBOARDS} o
"""

CLEAN_ONBOARDING_GOALS_SQL = f"""
SELECT seq,
       CASE WHEN NOT {goals_unknown_sql('goals')} AND len(goals) > 0 THEN {goals_clean_sql('goals')} END AS goals_clean,
       CASE WHEN {goals_unknown_sql('goals')} THEN 'GOAL_UNKNOWN'
            WHEN goals IS NULL OR len(goals) = 0 THEN 'GOALS_EMPTY' END AS error_code
FROM {ONBOARDS} o
"""

CHECK_BIRTH_DATES_SQL = f"""
SELECT seq, {utc_date_sql('ts')} AS as_of_date,
       CASE WHEN date_of_birth IS NOT NULL AND date_of_birth >= {utc_date_sql('ts')} THEN 'DOB_NOT_PAST' END AS error_code
FROM {ONBOARDS} o
"""

ASSIGN_MEMBER_IDS_SQL = f"""
SELECT seq, {member_id_sql('seq')} AS member_id FROM {SIGNUPS} s
"""

SIGNUP_VALIDATION_ERRORS_SQL = f"""
WITH c AS (SELECT seq, {norm_email_sql('email')} AS e, {field_error_sql('email', 'full_name')} AS code
           FROM {SIGNUPS} s)
SELECT seq, code AS error_code, 400 AS status,
       CASE code WHEN 'EMAIL_BLANK' THEN 'Email must not be blank'
                 WHEN 'EMAIL_INVALID' THEN 'Email ''' || e || ''' is not a valid email address'
                 WHEN 'NAME_BLANK' THEN 'Full name must not be blank'
                 WHEN 'NAME_TOO_LONG' THEN 'Full name must be at most 120 characters'
                 ELSE 'Email must be at most 320 characters' END AS detail
FROM c WHERE code IS NOT NULL
"""

ONBOARDING_VALIDATION_ERRORS_SQL = f"""
WITH c AS (
  SELECT seq, coalesce(
    CASE WHEN {goals_unknown_sql('goals')} THEN 'GOAL_UNKNOWN' END,
    CASE WHEN {canon_sql('member_id')} IS NULL THEN 'ID_INVALID' END,
    CASE WHEN goals IS NULL OR len(goals) = 0 THEN 'GOALS_EMPTY' END,
    CASE WHEN date_of_birth IS NOT NULL AND date_of_birth >= {utc_date_sql('ts')} THEN 'DOB_NOT_PAST' END) AS code
  FROM {ONBOARDS} o)
SELECT seq, code AS error_code, 400 AS status FROM c WHERE code IS NOT NULL
"""

# The replay as sets: winners per email and per member, judged in seq order.
_REPLAY_CTES = f"""
st AS (SELECT id, {norm_email_sql('email')} AS email_norm, status = 'ONBOARDED' AS onb FROM member_store),
sc AS (SELECT seq, ts, {norm_email_sql('email')} AS e, {trim_sql('full_name')} AS n,
              {field_error_sql('email', 'full_name')} AS fe FROM {SIGNUPS} s),
firsts AS (SELECT e, min(seq) AS seq FROM sc WHERE fe IS NULL GROUP BY e),
acc AS (SELECT seq, e FROM firsts WHERE e NOT IN (SELECT email_norm FROM st WHERE email_norm IS NOT NULL)),
reg AS (
  SELECT sc.seq, sc.ts, sc.e, coalesce(sc.fe, CASE WHEN acc.seq IS NULL THEN 'EMAIL_TAKEN' END) AS code
  FROM sc LEFT JOIN acc ON sc.seq = acc.seq),
targets AS (SELECT id, CAST(NULL AS BIGINT) AS rseq, onb FROM st
            UNION ALL SELECT {member_id_sql('seq')}, seq, false FROM acc),
oc AS (SELECT seq, ts, member_id AS raw, {canon_sql('member_id')} AS canon,
              CASE WHEN {goals_unknown_sql('goals')} THEN 'GOAL_UNKNOWN' END AS pre,
              CASE WHEN goals IS NULL OR len(goals) = 0 THEN 'GOALS_EMPTY'
                   WHEN date_of_birth IS NOT NULL AND date_of_birth >= {utc_date_sql('ts')} THEN 'DOB_NOT_PAST'
              END AS post
       FROM {ONBOARDS} o),
res AS (
  SELECT oc.*, t.onb AS onb,
         coalesce(oc.pre, CASE WHEN oc.canon IS NULL THEN 'ID_INVALID' END,
                  CASE WHEN t.id IS NULL OR (t.rseq IS NOT NULL AND t.rseq >= oc.seq) THEN 'MEMBER_NOT_FOUND' END,
                  oc.post) AS code0
  FROM oc LEFT JOIN targets t ON t.id = oc.canon),
ow AS (SELECT canon, min(seq) AS seq, bool_or(onb) AS onb FROM res WHERE code0 IS NULL GROUP BY canon),
onb AS (
  SELECT res.seq, res.ts, res.raw, res.canon,
         coalesce(res.code0, CASE WHEN ow.seq IS NULL OR ow.onb THEN 'ALREADY_ONBOARDED' END) AS code
  FROM res LEFT JOIN ow ON res.seq = ow.seq)
"""

REGISTER_BATCH_SQL = f"""
WITH {_REPLAY_CTES}
SELECT seq, CASE WHEN code IS NULL THEN {member_id_sql('seq')} END AS member_id, code AS error_code,
       CASE WHEN code IS NULL THEN 201 WHEN code = 'EMAIL_TAKEN' THEN 409 ELSE 400 END AS status
FROM reg
"""

REPLAY_MEMBER_COMMANDS_SQL = f"""
WITH {_REPLAY_CTES}
SELECT seq, 'register' AS command, CASE WHEN code IS NULL THEN {member_id_sql('seq')} END AS member_id,
       code AS error_code,
       CASE WHEN code IS NULL THEN 201 WHEN code = 'EMAIL_TAKEN' THEN 409 ELSE 400 END AS status,
       CASE code WHEN 'EMAIL_BLANK' THEN 'Email must not be blank'
                 WHEN 'EMAIL_INVALID' THEN 'Email ''' || e || ''' is not a valid email address'
                 WHEN 'NAME_BLANK' THEN 'Full name must not be blank'
                 WHEN 'NAME_TOO_LONG' THEN 'Full name must be at most 120 characters'
                 WHEN 'EMAIL_TOO_LONG' THEN 'Email must be at most 320 characters'
                 WHEN 'EMAIL_TAKEN' THEN 'Email ' || e || ' is already registered' END AS detail
FROM reg
UNION ALL
SELECT seq, 'onboard', canon, code,
       CASE WHEN code IS NULL THEN 200 WHEN code = 'MEMBER_NOT_FOUND' THEN 404
            WHEN code = 'ALREADY_ONBOARDED' THEN 409 ELSE 400 END,
       CASE code WHEN 'MEMBER_NOT_FOUND' THEN 'Member ' || raw || ' was not found'
                 WHEN 'ALREADY_ONBOARDED' THEN 'Member ' || canon || ' has already completed onboarding'
                 WHEN 'GOALS_EMPTY' THEN 'Onboarding requires at least one wellness goal'
                 WHEN 'DOB_NOT_PAST' THEN 'Date of birth must be in the past'
                 WHEN 'GOAL_UNKNOWN' THEN 'Goals must be among SLEEP_BETTER, MOVE_MORE, EAT_WELL, STRESS_LESS, BUILD_STRENGTH'
                 WHEN 'ID_INVALID' THEN 'Member id ''' || coalesce(raw, '') || ''' is not a valid UUID' END
FROM onb
"""

SIGNUP_OUTCOME_COUNTS_SQL = f"""
WITH {_REPLAY_CTES}
SELECT coalesce(code, 'ACCEPTED') AS outcome, count(*) AS requests FROM reg GROUP BY 1
"""

ONBOARDING_OUTCOME_COUNTS_SQL = f"""
WITH {_REPLAY_CTES}
SELECT coalesce(code, 'ACCEPTED') AS outcome, count(*) AS requests FROM onb GROUP BY 1
"""

MEMBER_EVENT_LOG_SQL = f"""
WITH {_REPLAY_CTES}, goals_of AS (SELECT DISTINCT seq, goals FROM onboarding_requests)
SELECT seq, 'MemberRegistered' AS event_type, {member_id_sql('seq')} AS member_id, e AS email,
       CAST(NULL AS VARCHAR[]) AS goals, ts AS occurred_at
FROM reg WHERE code IS NULL
UNION ALL
SELECT onb.seq, 'MemberOnboarded', canon, NULL, {goals_clean_sql('g.goals')}, ts
FROM onb JOIN goals_of g ON g.seq = onb.seq WHERE code IS NULL
"""

EARLY_ONBOARDING_REQUESTS_SQL = f"""
WITH {_REPLAY_CTES}
SELECT onb.seq, onb.canon AS member_id, reg.seq AS registered_seq, reg.seq - onb.seq AS seq_gap
FROM onb JOIN reg ON reg.code IS NULL AND {member_id_sql('reg.seq')} = onb.canon
WHERE onb.code = 'MEMBER_NOT_FOUND' AND reg.seq > onb.seq
"""

FIRST_REGISTRATION_PER_EMAIL_SQL = f"""
WITH {_REPLAY_CTES}
SELECT f.e AS email_norm, min(sc.seq) AS first_seq, count(*) AS valid_requests,
       f.e IN (SELECT email_norm FROM st WHERE email_norm IS NOT NULL) AS stored,
       CASE WHEN f.e IN (SELECT email_norm FROM st WHERE email_norm IS NOT NULL) THEN NULL ELSE min(sc.seq) END
         AS winner_seq
FROM firsts f JOIN sc ON sc.e = f.e AND sc.fe IS NULL
GROUP BY f.e
"""

RESOLVE_ONBOARDING_TARGETS_SQL = f"""
WITH {_REPLAY_CTES}
SELECT oc.seq, oc.canon AS member_id_canon,
       CASE WHEN t.id IS NOT NULL AND t.rseq IS NULL THEN 'stored'
            WHEN t.id IS NOT NULL AND t.rseq < oc.seq THEN 'registered' END AS found_as,
       CASE WHEN t.rseq < oc.seq THEN t.rseq END AS registered_seq
FROM oc LEFT JOIN targets t ON t.id = oc.canon
WHERE oc.canon IS NOT NULL
"""

FIRST_ONBOARDING_PER_MEMBER_SQL = f"""
WITH {_REPLAY_CTES}
SELECT canon AS member_id_canon, min(seq) AS first_seq, count(*) AS valid_requests, bool_or(onb) AS stored_onboarded,
       CASE WHEN bool_or(onb) THEN NULL ELSE min(seq) END AS winner_seq
FROM res WHERE code0 IS NULL GROUP BY canon
"""

SPLIT_TAKEN_SIGNUPS_SQL = f"""
WITH e AS (SELECT seq, {norm_email_sql('email')} AS email_norm FROM {SIGNUPS} s WHERE ({email_error_sql('email')}) IS NULL),
st AS (SELECT DISTINCT {norm_email_sql('email')} AS email_norm FROM member_store)
SELECT seq, e.email_norm, st.email_norm IS NOT NULL AS taken FROM e LEFT JOIN st ON st.email_norm = e.email_norm
"""

FIND_MEMBERS_BY_EMAIL_SQL = f"""
WITH e AS (SELECT DISTINCT {norm_email_sql('email')} AS email_norm FROM {SIGNUPS} s
           WHERE ({email_error_sql('email')}) IS NULL),
st AS (SELECT {norm_email_sql('email')} AS email_norm, count(*) AS n, min(id) AS id FROM member_store GROUP BY 1)
SELECT e.email_norm, coalesce(st.n, 0) AS stored_matches, st.id AS member_id
FROM e LEFT JOIN st ON st.email_norm = e.email_norm
"""

STORE_EMAIL_COLLISIONS_SQL = f"""
SELECT {norm_email_sql('email')} AS email_norm, count(*) AS rows, list_sort(list(id)) AS ids,
       list_sort(list(DISTINCT email)) AS spellings
FROM member_store GROUP BY 1 HAVING count(*) >= 2
"""

HOT_SIGNUP_EMAILS_SQL = f"""
WITH e AS (SELECT {norm_email_sql('email')} AS email_norm FROM {SIGNUPS} s WHERE ({email_error_sql('email')}) IS NULL),
c AS (SELECT email_norm, count(*) AS requests FROM e GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, email_norm) AS INTEGER) AS rank, email_norm, requests
FROM c ORDER BY requests DESC, email_norm LIMIT 10
"""


_LOAD = f"""
SELECT id, {norm_email_sql('email')} AS email, {trim_sql('full_name')} AS full_name, status,
  CASE WHEN prof THEN {goals_clean_sql('toks')} ELSE CAST([] AS VARCHAR[]) END AS goals,
  CASE WHEN prof THEN date_of_birth END AS date_of_birth, registered_at, onboarded_at,
  coalesce(
    CASE WHEN prof AND {goals_unknown_sql('toks')} THEN 'GOAL_UNKNOWN' END,
    CASE WHEN prof AND len(toks) = 0 THEN 'GOALS_EMPTY' END,
    CASE WHEN prof AND date_of_birth IS NOT NULL AND date_of_birth >= {AS_OF_SQL} THEN 'DOB_NOT_PAST' END,
    CASE WHEN {canon_sql('id')} IS NULL THEN 'ID_INVALID' END,
    {email_error_sql('m.email')},
    {name_error_sql('m.full_name')},
    CASE WHEN status IS NULL OR status NOT IN ('REGISTERED', 'ONBOARDED') THEN 'STATUS_UNKNOWN' END) AS problem
FROM (SELECT *, NOT {blank_sql('goals')} AS prof,
             list_filter(list_transform(string_split(goals, ','), lambda t: {trim_sql('t')}), lambda t: t <> '') AS toks
      FROM member_store) m
"""

LOAD_MEMBER_STORE_SQL = _LOAD

MEMBER_VIEW_SQL = f"""
SELECT id, email, full_name, status, goals, date_of_birth, registered_at, onboarded_at
FROM ({_LOAD}) l WHERE problem IS NULL
"""

MEMBER_WELCOME_MESSAGES_SQL = f"""
SELECT id, split_part(full_name, ' ', 1) AS first_name,
       list_transform(goals, lambda g: lower(replace(g, '_', ' '))) AS goal_labels,
       'Welcome, ' || full_name || '! Member ' || id || ' is now ' || status || '. Goals: '
         || array_to_string(goals, ', ') || '.' AS welcome
FROM ({_LOAD}) l WHERE problem IS NULL
"""

UPSERT_MEMBER_STORE_SQL = """
WITH latest AS (
  SELECT id, email, full_name, status, goals, date_of_birth, registered_at, onboarded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY save_seq DESC) AS r FROM member_saves) s
  WHERE r = 1)
SELECT * FROM latest
UNION ALL
SELECT id, email, full_name, status, goals, date_of_birth, registered_at, onboarded_at
FROM member_store WHERE id NOT IN (SELECT id FROM latest)
"""

CONVERSATION_SESSIONS_SQL = r"""
WITH t AS (SELECT DISTINCT conv_id, turn, role, text FROM chat_turns),
s AS (SELECT conv_id, turn, role = 'user' AS is_user,
             role = 'user' AND (
               regexp_replace(text, '\A[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') = ''
               OR lower(regexp_replace(text, '\A[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) = 'exit') AS stops
      FROM t),
stops AS (SELECT conv_id, min(turn) FILTER (WHERE stops) AS stop_turn FROM s GROUP BY conv_id)
SELECT s.conv_id,
       count(*) FILTER (WHERE is_user AND (stop_turn IS NULL OR turn < stop_turn)) AS user_turns,
       any_value(stop_turn) AS stop_turn,
       count(*) FILTER (WHERE stop_turn IS NOT NULL AND turn > stop_turn) AS ignored_turns,
       count(*) AS total_turns
FROM s JOIN stops USING (conv_id) GROUP BY s.conv_id
"""

MERGE_COMMAND_LOG_SQL = """
WITH u AS (
  SELECT DISTINCT seq, ts, 'signup_requests' AS source FROM signup_requests
  UNION SELECT DISTINCT seq, ts, 'onboarding_requests' FROM onboarding_requests
  UNION SELECT DISTINCT seq, ts, 'api_requests' FROM api_requests
  UNION SELECT DISTINCT seq, ts, 'intent_messages' FROM intent_messages)
SELECT seq, ts, source, row_number() OVER (ORDER BY seq) AS position FROM u
"""

MEMBER_GOAL_MIX_SQL = f"""
WITH {_REPLAY_CTES}, goals_of AS (SELECT DISTINCT seq, goals FROM onboarding_requests),
accepted_onb AS (SELECT onb.canon AS id, {goals_clean_sql('g.goals')} AS goals
                 FROM onb JOIN goals_of g ON g.seq = onb.seq WHERE code IS NULL),
onboarded AS (
  SELECT id, goals FROM accepted_onb
  UNION ALL
  SELECT id, list_distinct(list_transform(string_split(goals, ','), lambda t: trim(t, ' ' || chr(9) || chr(10) || chr(13)))) FROM member_store
  WHERE status = 'ONBOARDED' AND id NOT IN (SELECT id FROM accepted_onb)),
per_goal AS (SELECT g AS goal, count(*) AS members FROM (SELECT unnest(goals) AS g FROM onboarded) GROUP BY 1)
SELECT c.goal, c.label, c.position, coalesce(p.members, 0) AS members
FROM goal_catalog c LEFT JOIN per_goal p ON p.goal = c.goal
"""

#: Job name -> reference SQL.
JOB_SQL = {
    "clean_signup_emails": CLEAN_SIGNUP_EMAILS_SQL,
    "clean_signup_names": CLEAN_SIGNUP_NAMES_SQL,
    "canonical_member_ids": CANONICAL_MEMBER_IDS_SQL,
    "clean_onboarding_goals": CLEAN_ONBOARDING_GOALS_SQL,
    "check_birth_dates": CHECK_BIRTH_DATES_SQL,
    "assign_member_ids": ASSIGN_MEMBER_IDS_SQL,
    "signup_validation_errors": SIGNUP_VALIDATION_ERRORS_SQL,
    "onboarding_validation_errors": ONBOARDING_VALIDATION_ERRORS_SQL,
    "register_batch": REGISTER_BATCH_SQL,
    "replay_member_commands": REPLAY_MEMBER_COMMANDS_SQL,
    "signup_outcome_counts": SIGNUP_OUTCOME_COUNTS_SQL,
    "onboarding_outcome_counts": ONBOARDING_OUTCOME_COUNTS_SQL,
    "member_event_log": MEMBER_EVENT_LOG_SQL,
    "early_onboarding_requests": EARLY_ONBOARDING_REQUESTS_SQL,
    "first_registration_per_email": FIRST_REGISTRATION_PER_EMAIL_SQL,
    "resolve_onboarding_targets": RESOLVE_ONBOARDING_TARGETS_SQL,
    "first_onboarding_per_member": FIRST_ONBOARDING_PER_MEMBER_SQL,
    "split_taken_signups": SPLIT_TAKEN_SIGNUPS_SQL,
    "find_members_by_email": FIND_MEMBERS_BY_EMAIL_SQL,
    "store_email_collisions": STORE_EMAIL_COLLISIONS_SQL,
    "hot_signup_emails": HOT_SIGNUP_EMAILS_SQL,
    "load_member_store": LOAD_MEMBER_STORE_SQL,
    "member_view": MEMBER_VIEW_SQL,
    "member_welcome_messages": MEMBER_WELCOME_MESSAGES_SQL,
    "upsert_member_store": UPSERT_MEMBER_STORE_SQL,
    "conversation_sessions": CONVERSATION_SESSIONS_SQL,
    "merge_command_log": MERGE_COMMAND_LOG_SQL,
    "member_goal_mix": MEMBER_GOAL_MIX_SQL,
}
