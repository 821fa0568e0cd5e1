"""memberflow: membership data jobs on Spark.

Sign-up requests, onboarding requests, raw API logs, agent intents and chat
transcripts go in; a clean member table, one outcome per request and an event
log come out.  Every job is an ordinary DataFrame plan (or a Structured
Streaming query over one), so Catalyst prunes columns, pushes filters into the
Parquet scans and plans the shuffles.

Subpackages:

* ``functions`` - column expressions: normalising emails and names,
  canonical member ids, goal sets, dates, messages.
* ``sources`` - table readers with fixed schemas, request/intent parsers,
  the stored-member loader and the writers.
* ``operators`` - keyed operators: first-per-key, target resolution, upserts,
  audits, lookups, sketches and conversation windows.
* ``plans`` - whole jobs: bulk registration, bulk onboarding, the command
  replay, the API log, agent intents, chat intake, batched replays.
* ``streaming`` - the same jobs as restartable Structured Streaming queries.
* ``jobs`` - one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
