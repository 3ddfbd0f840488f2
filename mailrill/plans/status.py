"""Status-sync queries and jobs over a table folder.

Each ``(spark, tables)`` function reads the tables it needs from the folder
``tables`` and returns one DataFrame; the jobs among them also write their
outputs (next snapshots, change sets, summaries) to a fresh run folder under
the session's shared work folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailrill.functions.status import status_priority
from mailrill.functions.times import as_timestamp, utc_month
from mailrill.operators import status_sync as ss
from mailrill.operators.results import STATUS_SYNC, run_result
from mailrill.operators.util import with_sequential_ids
from mailrill.policy import DEFAULT_POLICY, Policy, run_time
from mailrill.session import configure, new_run_dir, work_root
from mailrill.sources.sinks import write_parquet
from mailrill.sources.tables import read_parquet, read_table

# A change set or overlay up to this many rows (a few tens of bytes each) is
# broadcast into the queue; larger ones use a shuffled join.
BROADCAST_ROW_LIMIT = 2_000_000

# Fixed instant of the point-in-time status view.
STATUS_VIEW_AT = datetime.fromisoformat("2025-07-01T00:00:00+00:00")


def _inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_table(spark, tables, "email_queue"), read_table(spark, tables, "email_events")


def filter_open_queue(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Queue emails whose status can still change, inside the six-month lookback."""
    queue, _ = _inputs(spark, tables)
    return ss.filter_open_queue(queue, as_timestamp(as_of), policy).select(
        "id", "resendEmailId", "statusId", "createdAt"
    )


def filter_rankable_events(spark: SparkSession, tables: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Event rows whose status takes part in ranking, with their priority."""
    _, events = _inputs(spark, tables)
    return ss.filter_rankable_events(events, policy).select("id", "resendEmailId", "statusId", "createdAt", "priority")


def status_priority_counts(spark: SparkSession, tables: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Event rows per status with the ranking priority the status carries."""
    _, events = _inputs(spark, tables)
    counts = events.groupBy("statusId").agg(F.count(F.lit(1)).alias("events"))
    return counts.select("statusId", status_priority(F.col("statusId"), policy).alias("priority"), "events")


def semi_join_candidate_events(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Event rows of candidate queue emails only."""
    queue, events = _inputs(spark, tables)
    candidates = ss.sync_candidates(queue, as_of_col(as_of), policy)
    return ss.semi_join_candidate_events(events, candidates).select("id", "resendEmailId", "statusId", "createdAt")


def as_of_col(as_of) -> Column:
    return as_timestamp(as_of)


def winning_event_per_email(spark: SparkSession, tables: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each email id's most important event and its number of rankable events."""
    _, events = _inputs(spark, tables)
    return ss.winning_event_per_email(events, policy)


def join_queue_winners(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each candidate queue email paired with its winning event."""
    queue, events = _inputs(spark, tables)
    candidates = ss.sync_candidates(queue, as_of_col(as_of), policy)
    return ss.join_queue_winners(candidates, ss.winning_event_per_email(events, policy))


def status_changes(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The uncapped change set of a status sync."""
    queue, events = _inputs(spark, tables)
    return ss.status_changes(queue, events, as_of_col(as_of), policy)


def cap_candidates(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The first candidates of one capped run, lowest queue id first."""
    queue, _ = _inputs(spark, tables)
    candidates = ss.sync_candidates(queue, as_of_col(as_of), policy).select("id", "resendEmailId", "statusId")
    return ss.cap_candidates(candidates, policy.candidate_cap)


def cap_updates(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The uncapped change set cut to the update cap, lowest queue id first."""
    return ss.cap_updates(status_changes(spark, tables, as_of, policy), policy.update_cap)


def status_transition_counts(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Number of queue rows per (current, new) status pair a sync would apply."""
    changes = status_changes(spark, tables, as_of, policy)
    return changes.groupBy("current_status_id", "new_status_id").agg(F.count(F.lit(1)).alias("changes"))


def email_status_as_of(spark: SparkSession, tables: str, at=STATUS_VIEW_AT, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each email's winning status using only events logged by ``at``."""
    _, events = _inputs(spark, tables)
    logged = events.filter(F.col("createdAt").isNotNull() & (F.col("createdAt") <= as_timestamp(at)))
    return ss.winning_event_per_email(logged, policy).select("resendEmailId", "statusId", "webhookReceivedAt")


def email_status_history(spark: SparkSession, tables: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Which status the log gave each email, from when until when."""
    _, events = _inputs(spark, tables)
    return ss.email_status_history(events, new_run_dir(spark, "status_history"), policy)


def stale_open_statuses(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open queue emails older than the lookback whose status disagrees with their winner."""
    queue, events = _inputs(spark, tables)
    stale = queue.filter(
        F.col("statusId").isin(list(policy.open_statuses))
        & F.col("resendEmailId").isNotNull()
        & (F.col("createdAt") < ss.lookback_cutoff(as_of_col(as_of), policy))
    )
    return _winner_conflicts(stale, events, policy).select("id", "statusId", "winnerStatusId", "createdAt")


def final_status_conflicts(spark: SparkSession, tables: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Queue emails frozen at a final status whose winning event has another status."""
    queue, events = _inputs(spark, tables)
    final = queue.filter(F.col("statusId").isin(list(policy.final_statuses)) & F.col("resendEmailId").isNotNull())
    return _winner_conflicts(final, events, policy).select("id", "statusId", "winnerStatusId")


def _winner_conflicts(rows: DataFrame, events: DataFrame, policy: Policy) -> DataFrame:
    winners = ss.winning_event_per_email(events, policy).select(
        F.col("resendEmailId").alias("_wid"), F.col("statusId").alias("winnerStatusId")
    )
    joined = rows.join(winners, rows["resendEmailId"] == winners["_wid"], "inner")
    return joined.filter(F.col("winnerStatusId") != F.col("statusId"))


# ---------------------------------------------------------------- jobs


@dataclass(frozen=True)
class SyncOutputs:
    """Where one status-sync run wrote its results."""

    queue_path: str
    changes_path: str
    summary_path: str


def run_status_sync(
    spark: SparkSession,
    queue: DataFrame,
    events: DataFrame,
    out_dir: str,
    as_of=None,
    policy: Policy = DEFAULT_POLICY,
    capped: bool = False,
) -> SyncOutputs:
    """One status-sync run: writes the change set, the next queue snapshot and the summary.

    A capped run ranks only the events of its capped candidates. The change
    set is written first and read back; its row count decides whether it is
    broadcast into the candidate rows or joined with them by a shuffle on the
    queue id. Rows that are not candidates are copied without a join either way.
    """
    configure(spark)
    ts = as_of_col(as_of)
    out = SyncOutputs(f"{out_dir}/queue", f"{out_dir}/changes", f"{out_dir}/summary")
    if capped:
        # The capped candidates (a bounded top-k) are written once, so the
        # queue is scanned once for them however often the plan reads them.
        candidates_path = f"{out_dir}/candidates"
        candidates = ss.sync_candidates(queue, ts, policy).select("id", "resendEmailId", "statusId")
        write_parquet(ss.cap_candidates(candidates, policy.candidate_cap), candidates_path)
        changes = ss.capped_changes_for(spark.read.parquet(candidates_path), events, policy)
    else:
        changes = ss.status_changes(queue, events, ts, policy)
    write_parquet(changes, out.changes_path)
    written = spark.read.parquet(out.changes_path)
    n = written.count()
    # Changes only ever name candidates, so the other rows (most of the wide
    # queue) are copied without taking part in the join.
    may_change = ss.candidate_condition(queue, ts, policy)
    decided = ss.apply_status_changes(queue.filter(may_change), written, ts, broadcast_changes=n <= BROADCAST_ROW_LIMIT)
    snapshot = queue.filter(~may_change).unionByName(decided)
    write_parquet(snapshot, out.queue_path)
    write_parquet(run_result(written, STATUS_SYNC, ts), out.summary_path)
    return out


def merge_change_set(spark: SparkSession, queue_table: str, changes_path: str, as_of=None) -> None:
    """Upserts a written change set by id into a catalog table that supports MERGE.

    For deployments whose queue lives in a table format with row-level
    updates; plain Parquet folders take the snapshot written by
    :func:`run_status_sync` instead.
    """
    view = "mailrill_status_changes"
    spark.read.parquet(changes_path).createOrReplaceTempView(view)
    stamp = _as_utc(as_of or run_time()).isoformat(" ")  # with its offset, so that the session's time zone does not matter
    spark.sql(
        f"""
        MERGE INTO {queue_table} AS q
        USING {view} AS c
        ON q.id = c.queue_id
        WHEN MATCHED THEN UPDATE SET
          statusId = c.new_status_id,
          lastEmailSentAt = c.last_email_sent_at,
          updatedAt = TIMESTAMP '{stamp}'
        """
    )


def _as_utc(value) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def sync_email_statuses(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Uncapped status sync; returns the next queue snapshot it wrote."""
    queue, events = _inputs(spark, tables)
    out = run_status_sync(spark, queue, events, new_run_dir(spark, "status_sync"), as_of, policy)
    return spark.read.schema(queue.schema).parquet(out.queue_path)


def sync_email_statuses_capped(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One capped status-sync run; returns the change set it applied."""
    queue, events = _inputs(spark, tables)
    out = run_status_sync(spark, queue, events, new_run_dir(spark, "status_sync_capped"), as_of, policy, capped=True)
    return spark.read.parquet(out.changes_path).select(*ss.CHANGE_COLUMNS)


def update_summary(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows an uncapped and a capped run would change, and whether to run again."""
    queue, events = _inputs(spark, tables)
    ts = as_of_col(as_of)
    winners = ss.winning_event_per_email(events, policy)
    uncapped = ss.status_changes(queue, events, ts, policy).select(F.lit(False).alias("_capped"))
    capped = ss.capped_status_changes(queue, winners, ts, policy).select(F.lit(True).alias("_capped"))
    counts = uncapped.unionByName(capped).agg(
        F.count_if(~F.col("_capped")).alias("batchSize"), F.count_if(F.col("_capped")).alias("cappedBatchSize")
    )
    return counts.select(
        "batchSize",
        (F.col("batchSize") > 0).alias("moreToProcess"),
        "cappedBatchSize",
        (F.col("cappedBatchSize") > 0).alias("cappedMoreToProcess"),
    )


# One drain run's changes, written to its own folder.
DRAIN_CHANGES = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("newStatusId", T.IntegerType()),
    T.StructField("newSentAt", T.TimestampType()),
    T.StructField("stays", T.BooleanType()),
    T.StructField("run", T.IntegerType()),
])


def drain_candidates(queue: DataFrame, winners: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every sync candidate with its email's winner, for the drain loop.

    Columns: id, statusId, newStatusId and newSentAt (the winner, NULL when the
    email has none), ``pending`` (the winner differs from the status) and
    ``stays`` (the winner's status is open, so the row is still a candidate
    after it changes). A row changes at most once during a drain, because
    winners do not change; rows outside this table never become candidates.
    """
    cands = ss.sync_candidates(queue, as_of, policy).select("id", "resendEmailId", "statusId")
    w = winners.select(
        F.col("resendEmailId").alias("_wid"),
        F.col("statusId").alias("newStatusId"),
        F.col("webhookReceivedAt").alias("newSentAt"),
    )
    joined = cands.join(w, cands["resendEmailId"] == w["_wid"], "left")
    return joined.select(
        "id",
        "statusId",
        "newStatusId",
        "newSentAt",
        F.coalesce(F.col("newStatusId") != F.col("statusId"), F.lit(False)).alias("pending"),
        F.coalesce(F.col("newStatusId").isin(list(policy.open_statuses)), F.lit(False)).alias("stays"),
    )


def drain_status_sync_job(
    spark: SparkSession,
    queue: DataFrame,
    events: DataFrame,
    out_dir: str,
    as_of=None,
    policy: Policy = DEFAULT_POLICY,
    max_runs: int | None = None,
) -> DataFrame:
    """Repeats capped runs until one changes nothing; returns the final per-row state.

    Each run takes the ``candidate_cap`` lowest-id current candidates and
    changes the ``update_cap`` lowest-id ones among them whose winner differs.
    The candidates are joined with their winners once and written in id
    order with a dense position ``pos``. After that a run never touches the
    queue, the log or the winners: it reads only the positions its window can
    reach, ``[start, start + candidate_cap + L)``, where every position below
    ``start`` has left the candidate set and ``L`` rows at or above it have
    (dense positions guarantee at least ``candidate_cap`` current candidates
    in that range). The files are sorted by position, so Parquet statistics
    skip the rest, and a run costs the same on a queue of any size.

    Each run's changes are written to their own folder before the next run
    starts. A later run opens only those folders that reach into its window.
    The queue and all changes give the snapshot after any run. ``max_runs`` stops
    after that many runs; the changes of every run made are applied.
    """
    configure(spark)
    work_root(spark)  # the checkpoint below needs the shared folder
    ts = as_of_col(as_of)
    winners_path = f"{out_dir}/winners"
    write_parquet(ss.winning_event_per_email(events, policy), winners_path)
    winners = spark.read.parquet(winners_path)

    # Range partitions in id order, sorted inside; the reliable checkpoint
    # fixes their contents, so numbering them twice (counts, then rows) agrees.
    ranged = drain_candidates(queue, winners, ts, policy).repartitionByRange("id").sortWithinPartitions("id")
    numbered = with_sequential_ids(ranged.checkpoint(), 0, "pos")
    candidates_path = f"{out_dir}/candidates"
    write_parquet(numbered.sortWithinPartitions("pos"), candidates_path)
    candidates = spark.read.parquet(candidates_path)

    changes_root = f"{out_dir}/changes"
    cap, update_cap = policy.candidate_cap, policy.update_cap
    start = 0
    run = 0
    highest: dict[int, int] = {}  # the highest position that each run changed
    while True:
        run += 1
        done = _drain_done(spark, changes_root, [r for r, pos in highest.items() if pos >= start]).filter(F.col("pos") >= start)
        stats = done.agg(F.count_if(~F.col("stays")).alias("left"), F.count(F.lit(1)).alias("rows")).first()
        end = start + cap + stats["left"]
        d = done.select(F.col("pos").alias("_dpos"), F.col("stays").alias("_dstays"))
        if stats["rows"] <= BROADCAST_ROW_LIMIT:
            d = F.broadcast(d)
        reach = candidates.filter((F.col("pos") >= start) & (F.col("pos") < end))
        flagged = reach.join(d, reach["pos"] == d["_dpos"], "left")
        current = flagged.filter(F.col("_dpos").isNull() | F.col("_dstays"))
        window = current.orderBy("pos").limit(cap)
        changes = window.filter(F.col("pending") & F.col("_dpos").isNull()).orderBy("pos").limit(update_cap)
        run_path = f"{changes_root}/run-{run:04d}"
        write_parquet(
            changes.select("pos", "id", "newStatusId", "newSentAt", "stays", F.lit(run).alias("run")), run_path
        )
        written = spark.read.schema(DRAIN_CHANGES).parquet(run_path)
        last = written.agg(F.max("pos")).first()[0]
        if last is not None:
            highest[run] = last
        if last is None or (max_runs is not None and run >= max_runs):
            break
        # Move ``start`` to the first position in reach that is still a candidate.
        gone = done.unionByName(written).filter(~F.col("stays")).select(F.col("pos").alias("_gpos"))
        if stats["rows"] <= BROADCAST_ROW_LIMIT:
            gone = F.broadcast(gone)
        still = reach.join(gone, reach["pos"] == gone["_gpos"], "left_anti")
        first = still.agg(F.min("pos").alias("p")).first()["p"]
        start = end if first is None else first

    done = _drain_done(spark, changes_root, list(highest))
    overlay = done.select(
        "id",
        F.col("newStatusId").alias("statusId"),
        F.col("newSentAt").alias("lastEmailSentAt"),
        ts.alias("updatedAt"),
        F.col("run").alias("lastRun"),
    )
    base = queue.select("id", "resendEmailId", "statusId", "createdAt", "lastEmailSentAt", "updatedAt")
    final = _overlaid(base, overlay, done.count(), keep_run=True)
    return final.select("id", "statusId", "lastEmailSentAt", "updatedAt", "lastRun", F.lit(run).alias("runs"))


def _drain_done(spark: SparkSession, changes_root: str, runs: list[int]) -> DataFrame:
    """The changes of some drain runs (each row changes at most once)."""
    if not runs:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in DRAIN_CHANGES.fields])
    return spark.read.schema(DRAIN_CHANGES).parquet(*[f"{changes_root}/run-{r:04d}" for r in runs])


def _overlaid(base: DataFrame, overlay: DataFrame, overlay_rows: int, keep_run: bool = False) -> DataFrame:
    o = overlay.select(
        F.col("id").alias("_oid"),
        F.col("statusId").alias("_os"),
        F.col("lastEmailSentAt").alias("_ol"),
        F.col("updatedAt").alias("_ou"),
        F.col("lastRun").alias("lastRun"),
    )
    if overlay_rows <= BROADCAST_ROW_LIMIT:
        o = F.broadcast(o)
    j = base.join(o, base["id"] == o["_oid"], "left")
    hit = F.col("_oid").isNotNull()
    cols = [
        "id",
        "resendEmailId",
        F.when(hit, F.col("_os")).otherwise(F.col("statusId")).alias("statusId"),
        "createdAt",
        F.when(hit, F.col("_ol")).otherwise(F.col("lastEmailSentAt")).alias("lastEmailSentAt"),
        F.when(hit, F.col("_ou")).otherwise(F.col("updatedAt")).alias("updatedAt"),
    ]
    if keep_run:
        cols.append(F.col("lastRun").cast("int").alias("lastRun"))
    return j.select(*cols)


def drain_status_sync(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Capped runs until a run changes nothing; the final state of every queue row."""
    queue, events = _inputs(spark, tables)
    return drain_status_sync_job(spark, queue, events, new_run_dir(spark, "drain_status_sync"), as_of, policy)


# ------------------------------------------------- month-partitioned queue

MONTH = "createdMonth"


def write_queue_by_month(queue: DataFrame, path: str) -> str:
    """Writes a queue snapshot partitioned by UTC month of creation.

    A status sync changes only rows created inside the lookback, so with
    this layout :func:`sync_statuses_in_place` reads and rewrites only the
    most recent months instead of the whole queue.
    """
    return write_parquet(queue.withColumn(MONTH, utc_month(F.col("createdAt"))), path, partition_by=[MONTH])


def sync_statuses_by_month(
    spark: SparkSession,
    queue_path: str,
    events: DataFrame,
    out_dir: str,
    as_of=None,
    policy: Policy = DEFAULT_POLICY,
) -> SyncOutputs:
    """One uncapped sync of a month-partitioned queue that writes only the months that change.

    Only months inside the lookback are read (partition pruning), and only
    those holding a change are written, as complete month partitions, to
    ``out_dir/queue``; older months are neither read nor written. The next
    snapshot is the input with those months replaced, which a catalog table
    applies as ``INSERT OVERWRITE ... PARTITION (createdMonth)``.
    """
    configure(spark)
    ts = as_of_col(as_of)
    queue = read_parquet(spark, queue_path, "email_queue")
    recent = queue.filter(F.col(MONTH) >= utc_month(ss.lookback_cutoff(ts, policy)))
    out = SyncOutputs(f"{out_dir}/queue", f"{out_dir}/changes", f"{out_dir}/summary")
    write_parquet(ss.status_changes(recent, events, ts, policy), out.changes_path)
    changes = spark.read.parquet(out.changes_path)
    small = changes.count() <= BROADCAST_ROW_LIMIT
    may_change = ss.candidate_condition(recent, ts, policy)
    decided = ss.apply_status_changes(recent.filter(may_change), changes, ts, broadcast_changes=small)
    updated = recent.filter(~may_change).unionByName(decided)
    changed_ids = changes.select(F.col("queue_id").alias("id"))
    changed_months = recent.join(F.broadcast(changed_ids) if small else changed_ids, "id", "left_semi").select(MONTH).distinct()
    # At most one row per calendar month inside the lookback, so broadcasting it is bounded.
    write_parquet(updated.join(F.broadcast(changed_months), MONTH, "left_semi"), out.queue_path, partition_by=[MONTH])
    write_parquet(run_result(changes, STATUS_SYNC, ts), out.summary_path)
    return out


def status_sync_backlog(spark: SparkSession, tables: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per UTC month of creation: sync candidates, how many a sync would change, and how many of
    those it would freeze at a final status; sizes how many capped runs a day needs."""
    queue, events = _inputs(spark, tables)
    candidates = ss.sync_candidates(queue, as_of_col(as_of), policy)
    winners = ss.winning_event_per_email(events, policy).select(
        F.col("resendEmailId").alias("_wid"), F.col("statusId").alias("_ws")
    )
    joined = candidates.join(winners, candidates["resendEmailId"] == winners["_wid"], "left")
    pending = F.col("_ws").isNotNull() & (F.col("_ws") != F.col("statusId"))
    return joined.groupBy(utc_month(F.col("createdAt")).alias("month")).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(pending).alias("pending"),
        F.count_if(pending & F.col("_ws").isin(list(policy.final_statuses))).alias("pendingFinal"),
    )
