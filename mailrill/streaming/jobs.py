"""Structured Streaming versions of the pipeline jobs.

Processing streams (ingest, webhook intake, unsubscribe) use ``foreachBatch``
and write each micro-batch into partitions named by its batch id (see
:mod:`mailrill.sources.batches`). A batch that is replayed after a failure or a
restart (the checkpoint commits a batch only after its function returns)
therefore replaces its own earlier output instead of adding to it: exactly
once per sink, without a table format. Ingest and live unsubscribes mark a
batch when all of its tables are written; their readers see it in all or in none.

Aggregating streams keep their counts in checkpointed state and use no
watermark: a late row is still counted, whatever its lateness. Their update
output is written per batch, and :func:`latest_per_key` reads the newest value
of each key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mailrill.functions.times import as_timestamp
from mailrill.operators import ingest as ig
from mailrill.operators import status_sync as ss
from mailrill.operators import unsubscribe as us
from mailrill.operators import webhooks as wh
from mailrill.operators.util import next_id, with_sequential_ids
from mailrill.policy import BOUNCED, CLICKED, COMPLAINED, DEFAULT_POLICY, DELIVERED, OPENED, SENT, Policy, SigningConfig
from mailrill.schemas import (
    DELIVERY_TIMES, EMAIL_EVENTS, LIVE_UNSUBSCRIBES, PARSED_REQUESTS, TABLES, UNSUBSCRIBE_OUTCOMES, UNSUBSCRIBES,
)
from mailrill.session import configure
from mailrill.sources.batches import (
    BATCH, committed_batches, finish_batch, finished_batches, is_finished, latest_per_key, read_batch, read_finished,
    state_batches, write_batch, write_state,
)

#: Statuses that settle whether an email arrived.
RESOLVED_STATUSES = (DELIVERED, COMPLAINED, BOUNCED, CLICKED, OPENED)

LOG_COLUMNS = [f.name for f in EMAIL_EVENTS.fields]

# Rows of the queue that a status stream changed, newest per id wins.
OVERLAY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("statusId", T.IntegerType()),
    T.StructField("lastEmailSentAt", T.TimestampType()),
    T.StructField("updatedAt", T.TimestampType()),
    T.StructField("changedInBatch", T.LongType()),
])


#: A table beside the stream. A function that reads it is called for every batch, so that a
#: running stream sees rows that were added since; a DataFrame keeps the files it started with.
Table = DataFrame | Callable[[], DataFrame]


def _now(table: Table) -> DataFrame:
    return table() if callable(table) else table


def stream_source(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of table ``name`` arriving as Parquet files at ``path`` (a folder or a single file)."""
    path = path.rstrip("/")
    # A one-character class turns the path into a glob, which the file source
    # accepts for a single file as well as for a folder.
    glob = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(TABLES[name]).format("parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(glob)


def _run(
    source: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True,
    processing_time: str | None = None, name: str | None = None,
) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


@dataclass(frozen=True)
class IngestStreamPaths:
    checkpoint: str
    outcomes: str
    log: str
    quarantine: str
    counts: str
    # Markers of the batches that are in all four tables.
    finished: str


def start_ingest_stream(
    spark: SparkSession,
    messages: DataFrame,
    status: Table,
    paths: IngestStreamPaths,
    archived_log: DataFrame | None = None,
    as_of=None,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingests a stream of transport messages batch by batch.

    Per batch: outcomes, appended event-log rows (fresh ids after every id
    already used), quarantine rows, and the counts received, processed and
    invalid. ``read_finished`` shows a batch in all of these tables or in none.
    The status table is joined as a broadcast dimension.
    """
    configure(spark)
    ts = as_timestamp(as_of)
    state = {"next": None}

    def used_ids_end() -> int:
        top = next_id(archived_log) if archived_log is not None else 1
        return max(top, next_id(read_finished(spark, paths.log, EMAIL_EVENTS, paths.finished)))

    def process(batch: DataFrame, batch_id: int) -> None:
        if is_finished(spark, paths.finished, batch_id):
            return
        outcomes = ig.ingest_outcomes(batch, _now(status), ts)
        write_batch(outcomes, paths.outcomes, batch_id)
        written = read_batch(spark, paths.outcomes, outcomes.schema, batch_id)
        if state["next"] is None:
            state["next"] = used_ids_end()
        stored = written.filter(F.col("outcome") == F.lit(ig.STORED))
        n = stored.count()
        write_batch(with_sequential_ids(stored, state["next"]).select(*LOG_COLUMNS), paths.log, batch_id)
        state["next"] += n
        write_batch(ig.quarantine_rows(written), paths.quarantine, batch_id)
        counts = ig.ingest_summary(written).select("received", "processed", "invalid")
        write_batch(counts, paths.counts, batch_id)
        finish_batch(spark, paths.finished, batch_id)

    return _run(messages, process, paths.checkpoint, available_now, "1 minute")


@dataclass(frozen=True)
class IntakeStreamPaths:
    checkpoint: str
    outcomes: str
    messages: str


def start_intake_stream(
    spark: SparkSession, deliveries: DataFrame, signing: SigningConfig, paths: IntakeStreamPaths,
    available_now: bool = True,
) -> StreamingQuery:
    """Webhook intake over a stream: outcome rows and published messages per batch.

    No state is kept across deliveries; verification uses each row's own
    ``receivedAt``, so results do not depend on when rows arrive.
    """
    configure(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        outcomes = wh.webhook_intake(spark, batch, signing)
        write_batch(outcomes, paths.outcomes, batch_id)
        written = read_batch(spark, paths.outcomes, outcomes.schema, batch_id)
        published = written.filter(F.col("statusCode") == F.lit(200)).select(
            "messageId", F.col("message").alias("body"), F.col("receivedAt").alias("sentAt")
        )
        write_batch(published, paths.messages, batch_id)

    return _run(deliveries, process, paths.checkpoint, available_now, "1 minute")


@dataclass(frozen=True)
class UnsubscribeStreamPaths:
    checkpoint: str
    parsed: str
    outcomes: str
    unsubscribes: str


def start_unsubscribe_stream(
    spark: SparkSession,
    requests: DataFrame,
    queue: Table,
    unsubscribes: Table,
    paths: UnsubscribeStreamPaths,
    as_of=None,
    available_now: bool = True,
) -> StreamingQuery:
    """Decides unsubscribe requests batch by batch against everything recorded before.

    The recorded set of batch N is the initial table plus the ids accepted by
    batches before N, so an id accepted earlier makes later requests 409 and
    a replayed batch sees exactly what it saw the first time.
    """
    configure(spark)
    ts = as_timestamp(as_of)

    def process(batch: DataFrame, batch_id: int) -> None:
        recorded = _now(unsubscribes).select("messageId")
        earlier = committed_batches(spark, paths.unsubscribes, UNSUBSCRIBES, before=batch_id)
        if earlier is not None:
            recorded = recorded.unionByName(earlier.select("messageId"))
        write_batch(us.parse_requests(batch), paths.parsed, batch_id)
        parsed = read_batch(spark, paths.parsed, PARSED_REQUESTS, batch_id)
        decisions = us.decide_requests(parsed, _now(queue), recorded, ts)
        write_batch(decisions, paths.outcomes, batch_id)
        decided = read_batch(spark, paths.outcomes, decisions.schema, batch_id)
        write_batch(us.new_unsubscribes(decided, ts), paths.unsubscribes, batch_id)

    return _run(requests, process, paths.checkpoint, available_now, "1 minute")


@dataclass(frozen=True)
class LiveUnsubscribePaths:
    checkpoint: str
    parsed: str
    outcomes: str
    unsubscribes: str
    # Markers of the batches that are in both tables above.
    finished: str


def start_live_unsubscribe_stream(
    spark: SparkSession,
    requests: DataFrame,
    queue: Table,
    unsubscribes: Table,
    paths: LiveUnsubscribePaths,
    available_now: bool = True,
) -> StreamingQuery:
    """Answers each request as of its own arrival, whatever batch it comes in.

    The state is one row per
    unsubscribed email: the request that succeeded. When an older request for
    the same email comes later, it takes over, and the earlier success is
    answered again. :func:`live_outcomes` and :func:`live_unsubscribes` read the
    results. ``unsubscribes`` gives the records of other sources, not these.
    """
    configure(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        if is_finished(spark, paths.finished, batch_id):
            return
        write_batch(us.parse_requests(batch), paths.parsed, batch_id)
        parsed = read_batch(spark, paths.parsed, PARSED_REQUESTS, batch_id)
        accepted = _newest(spark, paths.unsubscribes, LIVE_UNSUBSCRIBES, "messageId", batch_id)
        answers = us.decide_requests_live(parsed, accepted, _now(queue), _now(unsubscribes))
        write_batch(answers, paths.outcomes, batch_id)
        recorded = read_batch(spark, paths.outcomes, UNSUBSCRIBE_OUTCOMES, batch_id).filter("statusCode = 200").select(
            F.col("key").alias("messageId"), F.col("unsubscribedAt").alias("createdAt"),
            F.col("unsubscribedAt").alias("updatedAt"), "requestId", "token",
        )
        write_state(recorded, paths.unsubscribes, LIVE_UNSUBSCRIBES, ["messageId"], batch_id)
        finish_batch(spark, paths.finished, batch_id)

    return _run(requests, process, paths.checkpoint, available_now, "1 minute")


def _newest(spark: SparkSession, path: str, schema: T.StructType, key: str, before: int | None = None) -> DataFrame:
    """The newest row of each key of a state table."""
    rows = state_batches(spark, path, schema, before) if before != 0 else None
    return spark.createDataFrame([], schema) if rows is None else latest_per_key(rows, [key]).select(*schema.names)


def live_outcomes(spark: SparkSession, paths: LiveUnsubscribePaths) -> DataFrame:
    """The current answer to each request of a live unsubscribe stream."""
    return latest_per_key(read_finished(spark, paths.outcomes, UNSUBSCRIBE_OUTCOMES, paths.finished, keep_batch=True), ["requestId"])


def live_unsubscribes(spark: SparkSession, paths: LiveUnsubscribePaths) -> DataFrame:
    """The recorded unsubscribes of a live stream: each email once, with the time of the request that succeeded."""
    last = finished_batches(spark, paths.finished).agg(F.max(BATCH)).first()[0]
    before = 0 if last is None else last + 1
    return _newest(spark, paths.unsubscribes, LIVE_UNSUBSCRIBES, "messageId", before).select(*UNSUBSCRIBES.names)


def start_window_counts(
    spark: SparkSession,
    rows: DataFrame,
    time_col: str,
    duration: str,
    keys: list[Column],
    checkpoint: str,
    out: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Checkpointed counts per tumbling window of ``time_col`` and ``keys``, late rows included.

    Update output mode writes the counts that changed in each batch; the
    newest value per key is the current count.
    """
    configure(spark)
    counts = rows.groupBy(F.window(F.col(time_col), duration).alias("w"), *keys).agg(F.count(F.lit(1)).alias("n"))
    flat = counts.select(F.col("w.start").alias("windowStart"), F.col("w.end").alias("windowEnd"), *[k for k in counts.columns if k not in ("w", "n")], "n")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    writer = flat.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_delivery_watch(
    spark: SparkSession, log_rows: DataFrame, checkpoint: str, times: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps when each email was sent and when it first arrived, bounced or drew a reaction.

    Both are minima over the email's events, kept in checkpointed state without
    a watermark: an outcome that reaches the log days late still counts. Each
    batch writes the emails that it touched; :func:`undelivered_alerts` reads them.
    """
    configure(spark)

    def first(*statuses: int) -> Column:
        return F.min(F.when(F.col("statusId").isin(*statuses), F.col("webhookReceivedAt")))

    watched = log_rows.filter(F.col("statusId").isin(SENT, *RESOLVED_STATUSES)).groupBy("resendEmailId").agg(
        first(SENT).alias("sentAt"), first(*RESOLVED_STATUSES).alias("resolvedAt")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_state(batch, times, DELIVERY_TIMES, ["resendEmailId"], batch_id)

    writer = watched.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def undelivered_alerts(spark: SparkSession, times: str, as_of=None, minutes: int = 60) -> DataFrame:
    """Emails sent at least ``minutes`` before ``as_of`` that had no outcome in time: resendEmailId, sentAt, resolvedAt.

    An alert appears when the time is up, gets its ``resolvedAt`` from a late
    outcome, and goes when an outcome turns out to have happened in time.
    """
    due = F.col("sentAt") + F.make_interval(mins=F.lit(minutes))
    late = F.col("resolvedAt").isNull() | (F.col("resolvedAt") > due)
    return _newest(spark, times, DELIVERY_TIMES, "resendEmailId").filter((due <= as_timestamp(as_of)) & late)


@dataclass(frozen=True)
class StatusStreamPaths:
    checkpoint: str
    overlay: str
    # Each batch's updated winners, written once and read back.
    winners: str


def start_status_stream(
    spark: SparkSession,
    log_rows: DataFrame,
    queue: Table,
    paths: StatusStreamPaths,
    as_of=None,
    policy: Policy = DEFAULT_POLICY,
    available_now: bool = True,
) -> StreamingQuery:
    """Status sync re-run on every micro-batch of event-log rows.

    The winner of an email is the minimum of a sort key over its events, so
    it can be kept incrementally: a streaming aggregate keeps one winner per
    email in the checkpointed state store and, in update mode, hands each
    batch only the emails whose winner the batch touched. No watermark: an
    event of any age still counts while its queue row is a candidate. Those
    emails' candidates, taken from the queue as left by earlier batches, are
    decided and their changes written as the batch's overlay partition. The
    stream must consume the log from its first file so the state covers all
    history.

    The batch's updated winners are written first and read back, so the
    stateful aggregate runs once per batch however often they are read, and
    only queue rows that are candidates in the base queue are read (only
    candidates ever change, so no other row can become one).
    """
    configure(spark)
    ts = as_timestamp(as_of)
    winners = ss.winning_event_per_email(log_rows, policy)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, paths.winners, batch_id)
        updated = read_batch(spark, paths.winners, batch.schema, batch_id)
        prior = state_batches(spark, paths.overlay, OVERLAY, before=batch_id) if batch_id else None
        touched = updated.select("resendEmailId")
        base = ss.sync_candidates(_now(queue), ts, policy).join(touched, "resendEmailId", "left_semi")
        current = overlay_queue(base, prior)
        changes = ss.filter_changed_statuses(ss.join_queue_winners(ss.sync_candidates(current, ts, policy), updated))
        delta = changes.select(
            F.col("queue_id").alias("id"),
            F.col("new_status_id").alias("statusId"),
            F.col("last_email_sent_at").alias("lastEmailSentAt"),
            ts.alias("updatedAt"),
            F.lit(batch_id).cast("long").alias("changedInBatch"),
        )
        write_state(delta, paths.overlay, OVERLAY, ["id"], batch_id)

    writer = winners.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def overlay_queue(queue: DataFrame, overlay_batches: DataFrame | None) -> DataFrame:
    """The queue with the newest overlay row of each changed id applied."""
    if overlay_batches is None:
        return queue
    latest = latest_per_key(overlay_batches, ["id"]).select(
        F.col("id").alias("_oid"), F.col("statusId").alias("_os"), F.col("lastEmailSentAt").alias("_ol"),
        F.col("updatedAt").alias("_ou"),
    )
    j = queue.join(latest, queue["id"] == latest["_oid"], "left")
    hit = F.col("_oid").isNotNull()
    replaced = {
        "statusId": F.when(hit, F.col("_os")).otherwise(F.col("statusId")),
        "lastEmailSentAt": F.when(hit, F.col("_ol")).otherwise(F.col("lastEmailSentAt")),
        "updatedAt": F.when(hit, F.col("_ou")).otherwise(F.col("updatedAt")),
    }
    return j.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in queue.columns])
