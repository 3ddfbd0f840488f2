"""Status sync: reconcile each open queue email's status with its most important event.

A queue email is a *candidate* while its status can still change (an open
status) and it was created inside the lookback window. Each provider email id
has a *winner* among its logged events: the best priority, then the latest
insert (NULL insert times first), then the latest event time (NULL last),
then the highest status id. A candidate whose winner has another status is a *change*:
its status becomes the winner's, ``lastEmailSentAt`` the winner's event time
and ``updatedAt`` the run's ``as_of``.

Plan shape: the winner is a ``min`` over a struct sort key grouped by email id,
so Spark pre-aggregates on the map side and a hot email id (link scanners can
put a tenth of the log on one id) never lands whole in one task. Candidates
meet winners in one equi-join on the email id; rows that cannot change bypass
the join and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrill.functions.status import status_priority
from mailrill.functions.times import months_before
from mailrill.operators.running import running_minimum
from mailrill.policy import DEFAULT_POLICY, Policy

CHANGE_COLUMNS = ["queue_id", "new_status_id", "last_email_sent_at", "current_status_id"]


def lookback_cutoff(as_of: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return months_before(as_of, policy.lookback_months)


def _open_recent(queue: DataFrame, as_of: Column, policy: Policy) -> Column:
    # NULL when the status or creation time is NULL; a filter drops such rows.
    return queue["statusId"].isin(list(policy.open_statuses)) & (queue["createdAt"] >= lookback_cutoff(as_of, policy))


def is_open_recent(queue: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Row condition: open status and created at or after the lookback cutoff (never NULL)."""
    return F.coalesce(_open_recent(queue, as_of, policy), F.lit(False))


def filter_open_queue(queue: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Queue rows whose status can still change, created inside the lookback.

    The plain comparisons (not a NULL-safe wrapper) reach the Parquet scan as
    pushed filters, so row groups of old or closed emails are skipped.
    """
    return queue.filter(_open_recent(queue, as_of, policy))


def candidate_condition(queue: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Whether a queue row is a sync candidate, as a value (never NULL)."""
    return is_open_recent(queue, as_of, policy) & queue["resendEmailId"].isNotNull()


def sync_candidates(queue: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open, recent queue rows that have a provider email id (filters pushed to the scan)."""
    return queue.filter(_open_recent(queue, as_of, policy) & queue["resendEmailId"].isNotNull())


def filter_rankable_events(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Event rows whose status takes part in ranking, with their ``priority``."""
    return events.filter(F.col("statusId").isin(list(policy.rankable_statuses))).withColumn(
        "priority", status_priority(F.col("statusId"), policy)
    )


def semi_join_candidate_events(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Events of candidate emails only; each event once however many candidates share its id."""
    keys = candidates.select("resendEmailId").filter(F.col("resendEmailId").isNotNull())
    return events.join(keys, "resendEmailId", "left_semi")


def _neg_micros(col: Column) -> Column:
    # Negated epoch microseconds: ascending order of this is "latest first",
    # and a NULL time stays NULL, which sorts first.
    return -F.unix_micros(col)


def _winner_order() -> Column:
    """Rankable events in the order in which they win, the winner first, with the columns of the event."""
    return F.struct(
        F.col("priority").alias("p"),
        _neg_micros(F.col("createdAt")).alias("c"),
        # A missing event time loses against any time.
        F.col("webhookReceivedAt").isNull().alias("wn"),
        _neg_micros(F.col("webhookReceivedAt")).alias("w"),
        (-F.col("statusId")).alias("s"),
        F.col("statusId").alias("statusId"),
        F.col("webhookReceivedAt").alias("webhookReceivedAt"),
        F.col("createdAt").alias("createdAt"),
    )


def winning_event_per_email(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per email id with a rankable event: the winner and the rankable event count.

    Columns: resendEmailId, statusId, webhookReceivedAt, createdAt, priority, events.
    """
    ranked = filter_rankable_events(events, policy)
    best = ranked.groupBy("resendEmailId").agg(F.min(_winner_order()).alias("w"), F.count(F.lit(1)).alias("events"))
    return best.select(
        "resendEmailId",
        F.col("w.statusId").alias("statusId"),
        F.col("w.webhookReceivedAt").alias("webhookReceivedAt"),
        F.col("w.createdAt").alias("createdAt"),
        F.col("w.p").alias("priority"),
        "events",
    )


def join_queue_winners(candidates: DataFrame, winners: DataFrame) -> DataFrame:
    """Each candidate paired with its email's winner (candidates without one drop out)."""
    c = candidates.select(
        F.col("id").alias("queue_id"),
        "resendEmailId",
        F.col("statusId").alias("current_status_id"),
    )
    w = winners.select(
        "resendEmailId",
        F.col("statusId").alias("new_status_id"),
        F.col("webhookReceivedAt").alias("last_email_sent_at"),
    )
    return c.join(w, "resendEmailId", "inner").select(
        "queue_id", "resendEmailId", "current_status_id", "new_status_id", "last_email_sent_at"
    )


def filter_changed_statuses(pairs: DataFrame) -> DataFrame:
    """Pairs whose winner differs from the current status, as the change set."""
    return pairs.filter(F.col("new_status_id") != F.col("current_status_id")).select(*CHANGE_COLUMNS)


def status_changes(
    queue: DataFrame, events: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The uncapped change set of one status sync."""
    candidates = sync_candidates(queue, as_of, policy)
    return filter_changed_statuses(join_queue_winners(candidates, winning_event_per_email(events, policy)))


def cap_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """The ``n`` candidates with the lowest id (a bounded top-k, not a full sort)."""
    return candidates.orderBy("id").limit(n)


def cap_updates(changes: DataFrame, n: int) -> DataFrame:
    """The ``n`` changes with the lowest queue id."""
    return changes.orderBy("queue_id").limit(n)


def capped_status_changes(
    queue: DataFrame,
    winners: DataFrame,
    as_of: Column,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Change set of one capped run: the lowest-id candidates take part, then the lowest-id changes.

    Candidates whose status already equals their winner still use up the
    first cap. Both caps are top-k selections of bounded size, so the capped
    candidates are small enough to broadcast into the join with ``winners``.
    """
    candidates = cap_candidates(
        sync_candidates(queue, as_of, policy).select("id", "resendEmailId", "statusId"),
        policy.candidate_cap,
    )
    pairs = join_queue_winners(F.broadcast(candidates), winners)
    return cap_updates(filter_changed_statuses(pairs), policy.update_cap)


def capped_changes_for(candidates: DataFrame, events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Change set of one capped run, given its capped candidates (at most ``candidate_cap`` rows).

    Only the candidates' emails are ranked: the log is cut to their email ids
    by a broadcast semi-join before the winner aggregate, so the rest of the
    log is scanned once and never shuffled, and the run's cost does not grow
    with the number of emails in the log.
    """
    keys = F.broadcast(candidates.select("resendEmailId").filter(F.col("resendEmailId").isNotNull()))
    winners = winning_event_per_email(events.join(keys, "resendEmailId", "left_semi"), policy)
    pairs = join_queue_winners(F.broadcast(candidates), winners)
    return cap_updates(filter_changed_statuses(pairs), policy.update_cap)


def apply_status_changes(
    queue: DataFrame, changes: DataFrame, as_of: Column, broadcast_changes: bool = False
) -> DataFrame:
    """The next queue snapshot: changed rows get the new status, event time and ``as_of``.

    Matching is by queue id. The new time is taken even when it is NULL or
    older than the current one. All other columns and rows pass through.
    ``broadcast_changes`` is for change sets whose size the caller has
    checked; otherwise Spark picks the join from its statistics.
    """
    cols = queue.columns
    ch = changes.select(
        F.col("queue_id").alias("_cid"),
        F.col("new_status_id").alias("_new_status"),
        F.col("last_email_sent_at").alias("_new_sent"),
        F.lit(True).alias("_matched"),
    )
    if broadcast_changes:
        ch = F.broadcast(ch)
    joined = queue.join(ch, queue["id"] == ch["_cid"], "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    replaced = {
        "statusId": F.when(matched, F.col("_new_status")).otherwise(F.col("statusId")),
        "lastEmailSentAt": F.when(matched, F.col("_new_sent")).otherwise(F.col("lastEmailSentAt")),
        "updatedAt": F.when(matched, as_of).otherwise(F.col("updatedAt")),
    }
    return joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in cols])


def next_queue_snapshot(
    queue: DataFrame, winners: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The queue after one uncapped sync, computed without shuffling rows that cannot change.

    Non-candidates are copied as they are; candidates are joined with the
    winners on the email id and decided one by one.
    """
    cols = queue.columns
    cond = candidate_condition(queue, as_of, policy)
    untouched = queue.filter(~cond)
    w = winners.select(
        F.col("resendEmailId").alias("_wid"),
        F.col("statusId").alias("_new_status"),
        F.col("webhookReceivedAt").alias("_new_sent"),
    )
    cand = queue.filter(cond)
    joined = cand.join(w, cand["resendEmailId"] == w["_wid"], "left")
    changed = F.col("_wid").isNotNull() & (F.col("_new_status") != F.col("statusId"))
    replaced = {
        "statusId": F.when(changed, F.col("_new_status")).otherwise(F.col("statusId")),
        "lastEmailSentAt": F.when(changed, F.col("_new_sent")).otherwise(F.col("lastEmailSentAt")),
        "updatedAt": F.when(changed, as_of).otherwise(F.col("updatedAt")),
    }
    decided = joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in cols])
    return untouched.unionByName(decided)


def email_status_history(events: DataFrame, path: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Periods of each email in which its winner has the same status: resendEmailId, statusId, validFrom, validTo.

    The winner at a time is the winner among the events inserted until then.
    Events without an insert time do not count. ``validTo`` is the next period's
    start, NULL for the last. The events of one email may spread over any number
    of tasks; intermediate rows are written below ``path``.
    """
    inserted = filter_rankable_events(events.filter(F.col("createdAt").isNotNull()), policy)
    instants = inserted.groupBy("resendEmailId", "createdAt").agg(F.min(_winner_order()).alias("best"))
    seen = running_minimum(instants, "resendEmailId", F.unix_micros("createdAt"), F.col("best"), f"{path}/instants")
    status = F.least("before", "best")["statusId"]
    starts = seen.filter(~status.eqNullSafe(F.col("before.statusId"))).select(
        "resendEmailId", status.alias("statusId"), F.col("createdAt").alias("validFrom")
    )
    # Backwards, the least start among later periods is the next one's.
    periods = running_minimum(starts, "resendEmailId", _neg_micros(F.col("validFrom")), F.col("validFrom"), f"{path}/starts")
    return periods.withColumnRenamed("before", "validTo")
