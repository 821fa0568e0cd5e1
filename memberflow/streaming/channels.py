"""One member table from a live stream of requests of all channels, which may arrive in any order.

A request counts at its place by ``seq``, however late it comes.  A late sign-up can take its email
from a later one; then that member disappears, and every request that named either member is judged
anew.  Only requests with the same email, or naming the same member, can be affected.  So all state is
kept in buckets: registrations by email, everything about a member by member id.  A micro-batch reads
and rewrites the buckets that it touches, and one marker makes them current together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.functions.members import member_id_for_seq
from memberflow.plans import channels as C
from memberflow.plans import replay as R
from memberflow.plans.reuse import Reuse
from memberflow.schemas import GOAL_CODES, MEMBER_COLUMNS, MEMBER_STORE, TABLE_SCHEMAS
from memberflow.session import new_work_dir
from memberflow.sources.published import Staged, TableSet
from memberflow.sources.tables import goal_codes, read_table
from memberflow.streaming.jobs import run_to_end, table_stream

#: Buckets of emails, and as many of member ids.  A micro-batch rewrites whole buckets, so large stores need more of them.
BUCKETS = 8
#: The one error of a registration that depends on others.
TAKEN = "EMAIL_TAKEN"


class ChannelState:
    """The bucketed state below a folder.

    ``registrations`` and ``lookups`` hold the requests received and what came of them, ``members`` the
    member table as far as requests touched its buckets.  ``stored_emails`` and ``stored_members`` are the
    table from before the first request.
    """

    def __init__(self, spark: SparkSession, root: str, store: DataFrame, codes: tuple[str, ...] = GOAL_CODES, buckets: int = BUCKETS):
        self.tables, self.codes, self.buckets = TableSet(spark, root), codes, buckets
        empty = C.Requests(*(spark.createDataFrame([], TABLE_SCHEMAS[n]) for n in (C.SIGNUPS, C.ONBOARDS, C.API, C.INTENTS)))
        registrations, lookups = C.parse_requests(empty, codes)
        judged = C.judge_registrations(registrations, R.stored_member_keys(store))
        error = T.StructField("error_code", T.StringType())
        self.schemas = {"registrations": judged.schema, "lookups": T.StructType([*lookups.drop("member_id_raw").schema, error]),
                        "members": C.member_rows(judged).schema, "stored_members": MEMBER_STORE,
                        "stored_emails": T.StructType([T.StructField("email_norm", T.StringType())])}
        if not self.tables.parts("stored_members"):
            self.tables.publish([*self._stage("stored_emails", R.stored_member_keys(store).select("email_norm"), F.col("email_norm")),
                                 *self._stage("stored_members", store.select(*MEMBER_COLUMNS), F.col("id"))])

    # -- buckets -----------------------------------------------------------

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _email_key(self, error: str) -> Column:
        """An invalid registration competes with none and goes to any bucket."""
        return F.when(F.coalesce(F.col(error), F.lit(TAKEN)) == TAKEN, F.col("email_norm")).otherwise(F.col("seq").cast("string"))

    def _member_key(self) -> Column:
        return F.coalesce(F.col("member_id_canon"), F.col("seq").cast("string"))

    def _buckets_of(self, rows: DataFrame, key: Column) -> set[int]:
        return {r.part for r in rows.select(self._bucket(key).alias("part")).distinct().collect()}

    def _stage(self, name: str, rows: DataFrame, key: Column) -> list[Staged]:
        return self.tables.stage_parts(name, rows.withColumn("part", self._bucket(key)))

    def _stage_read(self, name: str, rows: DataFrame, key: Column) -> tuple[list[Staged], DataFrame]:
        """Rows written to their buckets, and read back for the steps that follow."""
        staged = self._stage(name, rows, key)
        return staged, self.tables.read_staged(staged, rows.schema)

    def read(self, name: str, parts: set[int] | None = None) -> DataFrame:
        return self.tables.read(name, self.schemas[name], parts)

    # -- a micro-batch -----------------------------------------------------

    def apply(self, requests: C.Requests) -> None:
        """Add requests and bring everything that they affect up to date.  Requests that are known change nothing.

        Whole requests are dealt to tasks once, by ``seq``; only keys travel to judge them.
        """
        with Reuse() as reuse:
            registrations, lookups = map(reuse, C.parse_requests(requests, self.codes, reuse))
            lookups = lookups.drop("member_id_raw")
            emails = self._buckets_of(registrations, self._email_key("field_error"))
            known = self.read("registrations", emails).withColumn("field_error", F.when(F.col("error_code") != TAKEN, F.col("error_code")))
            registrations = self._with_known("registrations", registrations.withColumn("was_member", F.lit(False)), emails,
                                             known.withColumn("was_member", F.col("error_code").isNull()))
            judged = C.judge_registrations(registrations, self.read("stored_emails", emails), ["was_member"])
            new_registrations, judged = self._stage_read("registrations", judged, self._email_key("error_code"))

            # Members that appear or disappear, and those that new requests name
            appear = C.member_rows(judged.filter("not was_member"))
            vanish = judged.filter("was_member and error_code is not null").select(member_id_for_seq(F.col("seq")).alias("id"))
            ids = self._buckets_of(lookups, self._member_key()) | self._buckets_of(appear.select("id").union(vanish), F.col("id"))
            stored = self.read("stored_members", ids)
            C.refuse_stored_ids(appear.select("id", F.col("registered_seq").alias("seq")), stored)
            created = self._created(ids, vanish).unionByName(appear)

            targets = R.member_targets(R.stored_member_keys(stored)).unionByName(
                created.select("id", "registered_seq", F.col("from_start").alias("stored_onboarded")))
            lookups = self._with_known("lookups", lookups, ids, self.read("lookups", ids))
            new_lookups, lookups = self._stage_read("lookups", C.judge_lookups(lookups, targets, reuse), self._member_key())
            members = R.apply_onboardings(stored.unionByName(created, allowMissingColumns=True), C.onboarded_members(lookups),
                                          ["registered_seq", "from_start"])
            new_members = self._stage("members", members, F.col("id"))
        self.tables.publish([*new_registrations, *new_lookups, *new_members, *self._emptied("members", ids, new_members)])

    def _with_known(self, name: str, new: DataFrame, parts: set[int], known: DataFrame) -> DataFrame:
        """The requests ``known`` in some buckets, with new ones added."""
        if parts.isdisjoint(self.tables.parts(name)):
            return new
        return known.select(*new.columns).unionByName(new.join(known.select("seq"), "seq", "left_anti"))

    def _created(self, parts: set[int], vanish: DataFrame) -> DataFrame:
        """The members that earlier requests made, as they were before any request named them, without those that ``vanish``."""
        since = lambda name: F.when(F.col("from_start"), F.col(name))
        made = self.read("members", parts).filter("registered_seq is not null").withColumns({
            "status": F.coalesce(since("status"), F.lit("REGISTERED")), **{c: since(c) for c in ("goals", "date_of_birth", "onboarded_at")}})
        return made if parts.isdisjoint(self.tables.parts("members")) else made.join(vanish, "id", "left_anti")

    def _emptied(self, name: str, parts: set[int], staged: list[Staged]) -> list[Staged]:
        """Buckets that lost their last row, as when their only new member has vanished."""
        empty = (parts & self.tables.parts(name).keys()) - {s.part for s in staged}
        return [self.tables.stage(name, self.tables.spark.createDataFrame([], self.schemas[name]), part) for part in empty]

    # -- results -----------------------------------------------------------

    def _ledger(self) -> DataFrame:
        """What came of each request, in the columns that the results need."""
        lookups = self.read("lookups")
        columns = ["seq", "source", "command", "member_id", "error_code", "next_error", "ts", "email_norm", "goals"]
        return C.registration_ledger(self.read("registrations")).select(*columns).unionByName(lookups.select(
            "seq", "source", F.col("route").alias("command"), F.col("member_id_canon").alias("member_id"), "error_code",
            R.null_of("string").alias("next_error"), "ts", R.null_of("string").alias("email_norm"), F.col("goals_clean").alias("goals")))

    def outcomes(self) -> DataFrame:
        return C.request_outcomes(self._ledger())

    def events(self) -> DataFrame:
        return R.events_from_ledger(self._ledger())

    def members(self) -> DataFrame:
        untouched = self.tables.parts("stored_members").keys() - self.tables.parts("members").keys()
        return self.read("members").select(*MEMBER_COLUMNS).unionByName(self.read("stored_members", untouched))

    def quarantine(self) -> DataFrame:
        """The requests that could not be read, with the reason."""
        return self.outcomes().filter(F.col("error_code").isin(*C.UNREADABLE)).select("seq", "source", "error_code")


def request_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The requests of all channels as one stream, each marked with its table."""
    streams = [table_stream(spark, tables_dir, name, max_files_per_trigger).withColumn("source", F.lit(name))
               for name in (C.SIGNUPS, C.ONBOARDS, C.API, C.INTENTS)]
    merged = streams[0]
    for stream in streams[1:]:
        merged = merged.unionByName(stream, allowMissingColumns=True)
    return merged


def channel_handler(state: ChannelState):
    def handle(batch: DataFrame, batch_id: int) -> None:
        with Reuse() as reuse:
            batch = reuse(batch)
            state.apply(C.Requests(*(batch.filter(F.col("source") == name).select(*TABLE_SCHEMAS[name].fieldNames())
                                     for name in (C.SIGNUPS, C.ONBOARDS, C.API, C.INTENTS))))
    return handle


def stream_all_channels(spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None,
                        buckets: int = BUCKETS) -> DataFrame:
    """Keep one member table current from the requests of all channels, in any order; one outcome per request so far."""
    root = work_dir or new_work_dir(spark, "stream_all_channels")
    state = ChannelState(spark, f"{root}/state", read_table(spark, tables_dir, "member_store"), goal_codes(spark, tables_dir), buckets)
    run_to_end(request_stream(spark, tables_dir, max_files_per_trigger), channel_handler(state), f"{root}/checkpoint")
    return state.outcomes()
