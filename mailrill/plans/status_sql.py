"""Reference SQL for the status-sync queries, written for DuckDB over the same tables.

Each constant states in plain SQL what the matching query in
``mailrill.plans.status`` returns; the tests run both and compare rows. The
winner is spelled with a window here, which is the clearest statement of the
rule, while the Spark query uses a skew-safe aggregate.
"""

AS_OF = "TIMESTAMPTZ '2025-09-01 00:00:00+00'"
LOOKBACK_CUTOFF = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"

PRIORITY = """CASE "statusId" WHEN 7 THEN 1 WHEN 6 THEN 1 WHEN 8 THEN 2 WHEN 9 THEN 3
                      WHEN 4 THEN 4 WHEN 5 THEN 5 END"""

CANDIDATES = f"""candidates AS (
  SELECT * FROM email_queue
  WHERE "statusId" IN (2, 3, 4, 5, 10, 11) AND "createdAt" >= {LOOKBACK_CUTOFF}
    AND "resendEmailId" IS NOT NULL
)"""

WINNERS = f"""ranked AS (
  SELECT *, {PRIORITY} AS priority,
         row_number() OVER (PARTITION BY "resendEmailId"
                            ORDER BY {PRIORITY}, "createdAt" DESC NULLS FIRST,
                                     "webhookReceivedAt" DESC, "statusId" DESC) AS rn,
         count(*) OVER (PARTITION BY "resendEmailId") AS events
  FROM email_events WHERE "statusId" IN (4, 5, 6, 7, 8, 9)
), winners AS (SELECT * FROM ranked WHERE rn = 1)"""

CHANGES = f"""changes AS (
  SELECT c.id AS queue_id, w."statusId" AS new_status_id,
         w."webhookReceivedAt" AS last_email_sent_at, c."statusId" AS current_status_id
  FROM candidates c JOIN winners w ON w."resendEmailId" = c."resendEmailId"
  WHERE w."statusId" <> c."statusId"
)"""

FILTER_OPEN_QUEUE_SQL = f"""
SELECT id, "resendEmailId", "statusId", "createdAt" FROM email_queue
WHERE "statusId" IN (2, 3, 4, 5, 10, 11) AND "createdAt" >= {LOOKBACK_CUTOFF}
"""

FILTER_RANKABLE_EVENTS_SQL = f"""
SELECT id, "resendEmailId", "statusId", "createdAt", {PRIORITY} AS priority
FROM email_events WHERE "statusId" IN (4, 5, 6, 7, 8, 9)
"""

STATUS_PRIORITY_COUNTS_SQL = f"""
SELECT "statusId", {PRIORITY} AS priority, count(*) AS events FROM email_events GROUP BY "statusId"
"""

SEMI_JOIN_CANDIDATE_EVENTS_SQL = f"""
WITH {CANDIDATES}
SELECT id, "resendEmailId", "statusId", "createdAt" FROM email_events
WHERE "resendEmailId" IN (SELECT "resendEmailId" FROM candidates)
"""

WINNING_EVENT_PER_EMAIL_SQL = f"""
WITH {WINNERS}
SELECT "resendEmailId", "statusId", "webhookReceivedAt", "createdAt", priority, events FROM winners
"""

JOIN_QUEUE_WINNERS_SQL = f"""
WITH {CANDIDATES}, {WINNERS}
SELECT c.id AS queue_id, c."resendEmailId", c."statusId" AS current_status_id,
       w."statusId" AS new_status_id, w."webhookReceivedAt" AS last_email_sent_at
FROM candidates c JOIN winners w ON w."resendEmailId" = c."resendEmailId"
"""

STATUS_CHANGES_SQL = f"""
WITH {CANDIDATES}, {WINNERS}, {CHANGES}
SELECT * FROM changes
"""

CAP_CANDIDATES_SQL = f"""
WITH {CANDIDATES}
SELECT id, "resendEmailId", "statusId" FROM candidates ORDER BY id LIMIT 10000
"""

CAP_UPDATES_SQL = f"""
WITH {CANDIDATES}, {WINNERS}, {CHANGES}
SELECT * FROM changes ORDER BY queue_id LIMIT 3000
"""

CAPPED_CHANGES = f"""capped AS (
  SELECT * FROM candidates ORDER BY id LIMIT 10000
), capped_changes AS (
  SELECT c.id AS queue_id, w."statusId" AS new_status_id,
         w."webhookReceivedAt" AS last_email_sent_at, c."statusId" AS current_status_id
  FROM capped c JOIN winners w ON w."resendEmailId" = c."resendEmailId"
  WHERE w."statusId" <> c."statusId"
  ORDER BY queue_id LIMIT 3000
)"""

SYNC_EMAIL_STATUSES_CAPPED_SQL = f"""
WITH {CANDIDATES}, {WINNERS}, {CAPPED_CHANGES}
SELECT * FROM capped_changes
"""

UPDATE_SUMMARY_SQL = f"""
WITH {CANDIDATES}, {WINNERS}, {CHANGES}, {CAPPED_CHANGES}
SELECT (SELECT count(*) FROM changes) AS "batchSize",
       (SELECT count(*) FROM changes) > 0 AS "moreToProcess",
       (SELECT count(*) FROM capped_changes) AS "cappedBatchSize",
       (SELECT count(*) FROM capped_changes) > 0 AS "cappedMoreToProcess"
"""

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH {CANDIDATES}, {WINNERS}, {CHANGES}
SELECT current_status_id, new_status_id, count(*) AS changes FROM changes GROUP BY ALL
"""

SYNC_EMAIL_STATUSES_SQL = f"""
WITH {CANDIDATES}, {WINNERS}, {CHANGES}
SELECT q.id, q."messageId", q."resendEmailId", q."userId", q."categoryId",
       coalesce(c.new_status_id, q."statusId") AS "statusId", q."createdAt",
       CASE WHEN c.queue_id IS NOT NULL THEN c.last_email_sent_at ELSE q."lastEmailSentAt" END AS "lastEmailSentAt",
       CASE WHEN c.queue_id IS NOT NULL THEN {AS_OF} ELSE q."updatedAt" END AS "updatedAt",
       q.subject
FROM email_queue q LEFT JOIN changes c ON c.queue_id = q.id
"""

EMAIL_STATUS_AS_OF_SQL = f"""
SELECT "resendEmailId", "statusId", "webhookReceivedAt" FROM (
  SELECT *, row_number() OVER (PARTITION BY "resendEmailId"
                               ORDER BY {PRIORITY}, "createdAt" DESC, "webhookReceivedAt" DESC,
                                        "statusId" DESC) AS rn
  FROM email_events
  WHERE "statusId" IN (4, 5, 6, 7, 8, 9) AND "createdAt" IS NOT NULL
    AND "createdAt" <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
) WHERE rn = 1
"""

STALE_OPEN_STATUSES_SQL = f"""
WITH {WINNERS}
SELECT q.id, q."statusId", w."statusId" AS "winnerStatusId", q."createdAt"
FROM email_queue q JOIN winners w ON w."resendEmailId" = q."resendEmailId"
WHERE q."statusId" IN (2, 3, 4, 5, 10, 11) AND q."createdAt" < {LOOKBACK_CUTOFF}
  AND w."statusId" <> q."statusId"
"""

FINAL_STATUS_CONFLICTS_SQL = f"""
WITH {WINNERS}
SELECT q.id, q."statusId", w."statusId" AS "winnerStatusId"
FROM email_queue q JOIN winners w ON w."resendEmailId" = q."resendEmailId"
WHERE q."statusId" IN (6, 7, 8, 9) AND w."statusId" <> q."statusId"
"""

STATUS_SYNC_BACKLOG_SQL = f"""
WITH {CANDIDATES}, {WINNERS}
SELECT CAST(date_trunc('month', c."createdAt" AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS candidates,
       count(*) FILTER (WHERE w."statusId" <> c."statusId") AS pending,
       count(*) FILTER (WHERE w."statusId" <> c."statusId" AND w."statusId" IN (6, 7, 8, 9)) AS "pendingFinal"
FROM candidates c LEFT JOIN winners w ON w."resendEmailId" = c."resendEmailId"
GROUP BY 1
"""

EMAIL_STATUS_HISTORY_SQL = f"""
WITH ranked AS (
  SELECT *, {PRIORITY} AS priority FROM email_events
  WHERE "statusId" IN (4, 5, 6, 7, 8, 9) AND "createdAt" IS NOT NULL
), instants AS (
  SELECT DISTINCT "resendEmailId", "createdAt" AS since FROM ranked
), winners AS (
  SELECT i."resendEmailId", i.since, r."statusId",
         row_number() OVER (PARTITION BY i."resendEmailId", i.since
                            ORDER BY r.priority, r."createdAt" DESC, r."webhookReceivedAt" DESC, r."statusId" DESC) AS rn
  FROM instants i JOIN ranked r ON r."resendEmailId" = i."resendEmailId" AND r."createdAt" <= i.since
), compared AS (
  SELECT *, lag("statusId") OVER (PARTITION BY "resendEmailId" ORDER BY since) AS earlier FROM winners WHERE rn = 1
)
SELECT "resendEmailId", "statusId", since AS "validFrom",
       lead(since) OVER (PARTITION BY "resendEmailId" ORDER BY since) AS "validTo"
FROM compared WHERE earlier IS NULL OR earlier <> "statusId"
"""
