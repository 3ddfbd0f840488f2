"""Reference SQL for the analytics reports, written for DuckDB over the same tables.

Exact percentiles are spelled out as nearest rank: the value at position
max(1, ceil(q * n)) of the sorted values.
"""

DEDUPE_EMAIL_EVENTS_SQL = """
SELECT id, "resendEmailId", "statusId", "webhookReceivedAt", "createdAt", copies FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY "resendEmailId", "statusId", "webhookReceivedAt") AS copies
  FROM email_events
  WINDOW w AS (PARTITION BY "resendEmailId", "statusId", "webhookReceivedAt" ORDER BY "createdAt" ASC NULLS LAST, id)
) WHERE rn = 1
"""

EMAIL_LIFECYCLE_SQL = """
SELECT "resendEmailId",
       min("webhookReceivedAt") FILTER (WHERE "statusId" = 3) AS "sentAt",
       min("webhookReceivedAt") FILTER (WHERE "statusId" = 4) AS "deliveredAt",
       min("webhookReceivedAt") FILTER (WHERE "statusId" = 9) AS "firstOpenedAt",
       min("webhookReceivedAt") FILTER (WHERE "statusId" = 8) AS "firstClickedAt",
       min("webhookReceivedAt") FILTER (WHERE "statusId" = 7) AS "bouncedAt",
       min("webhookReceivedAt") FILTER (WHERE "statusId" = 6) AS "complainedAt",
       count(*) FILTER (WHERE "statusId" = 5) AS delays,
       count(*) AS events
FROM email_events GROUP BY "resendEmailId"
"""

FLAGS = """flags AS (
  SELECT "resendEmailId" AS rid,
         bool_or("statusId" = 4) AS s4, bool_or("statusId" = 6) AS s6, bool_or("statusId" = 7) AS s7,
         bool_or("statusId" = 8) AS s8, bool_or("statusId" = 9) AS s9, max("webhookReceivedAt") AS last
  FROM email_events GROUP BY "resendEmailId"
)"""

DELIVERY_FUNNEL_BY_CATEGORY_DAY_SQL = f"""
WITH {FLAGS}
SELECT q."categoryId", CAST(q."createdAt" AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS queued, count(q."resendEmailId") AS sent,
       count(*) FILTER (WHERE f.s4) AS delivered, count(*) FILTER (WHERE f.s9) AS opened,
       count(*) FILTER (WHERE f.s8) AS clicked, count(*) FILTER (WHERE f.s7) AS bounced,
       count(*) FILTER (WHERE f.s6) AS complained
FROM email_queue q LEFT JOIN flags f ON f.rid = q."resendEmailId"
WHERE q."createdAt" IS NOT NULL
GROUP BY ALL
"""

USER_ENGAGEMENT_SUMMARY_SQL = f"""
WITH {FLAGS}
SELECT q."userId", count(*) AS emails,
       count(*) FILTER (WHERE f.s9 OR f.s8) AS opened, count(*) FILTER (WHERE f.s8) AS clicked,
       count(*) FILTER (WHERE f.s7 OR f.s6) AS bounced, max(f.last) AS "lastEventAt"
FROM email_queue q LEFT JOIN flags f ON f.rid = q."resendEmailId"
WHERE q."userId" IS NOT NULL
GROUP BY q."userId"
"""

TIME_TO_OPEN = """firsts AS (
  SELECT "resendEmailId" AS rid,
         min("webhookReceivedAt") FILTER (WHERE "statusId" = 4) AS delivered,
         min("webhookReceivedAt") FILTER (WHERE "statusId" = 9) AS opened
  FROM email_events GROUP BY "resendEmailId"
), vals AS (
  SELECT q."categoryId", (epoch_us(f.opened) - epoch_us(f.delivered)) / 1000000.0 AS v
  FROM email_queue q JOIN firsts f ON f.rid = q."resendEmailId"
  WHERE f.delivered IS NOT NULL AND f.opened IS NOT NULL AND f.opened >= f.delivered
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "categoryId" ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY "categoryId") AS n
  FROM vals
)"""

TIME_TO_OPEN_PERCENTILES_SQL = f"""
WITH {TIME_TO_OPEN}
SELECT "categoryId", any_value(n) AS n,
       min(v) FILTER (WHERE rn = greatest(1, ceil(0.5 * n))) AS p50,
       min(v) FILTER (WHERE rn = greatest(1, ceil(0.9 * n))) AS p90,
       min(v) FILTER (WHERE rn = greatest(1, ceil(0.99 * n))) AS p99
FROM ranked GROUP BY "categoryId"
"""

EVENT_INGEST_LATENCY_SQL = """
WITH lags AS (
  SELECT CAST("webhookReceivedAt" AT TIME ZONE 'UTC' AS DATE) AS day,
         (epoch_us("createdAt") - epoch_us("webhookReceivedAt")) / 1000000.0 AS lag
  FROM email_events WHERE "createdAt" IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY lag) AS rn, count(*) OVER (PARTITION BY day) AS n FROM lags
)
SELECT day, any_value(n) AS rows,
       min(lag) FILTER (WHERE rn = greatest(1, ceil(0.5 * n))) AS p50,
       min(lag) FILTER (WHERE rn = greatest(1, ceil(0.99 * n))) AS p99,
       max(lag) AS "maxLag", count(*) FILTER (WHERE lag > 3600) AS late
FROM ranked GROUP BY day
"""

LATE_EVENTS_SQL = """
SELECT id, "resendEmailId", "statusId", "webhookReceivedAt", "createdAt",
       (epoch_us("createdAt") - epoch_us("webhookReceivedAt")) / 1000000.0 AS "lagSeconds"
FROM email_events
WHERE "createdAt" IS NOT NULL AND (epoch_us("createdAt") - epoch_us("webhookReceivedAt")) > 3600000000
"""

ORPHAN_EVENTS_SQL = """
SELECT "resendEmailId", count(*) AS events, min("webhookReceivedAt") AS "firstAt", max("webhookReceivedAt") AS "lastAt"
FROM email_events
WHERE "resendEmailId" NOT IN (SELECT "resendEmailId" FROM email_queue WHERE "resendEmailId" IS NOT NULL)
GROUP BY "resendEmailId"
"""

EMAILS_WITHOUT_EVENTS_SQL = """
SELECT id, "resendEmailId", "statusId", "lastEmailSentAt" FROM email_queue q
WHERE "resendEmailId" IS NOT NULL AND "lastEmailSentAt" IS NOT NULL
  AND "lastEmailSentAt" < TIMESTAMPTZ '2025-08-31 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM email_events e WHERE e."resendEmailId" = q."resendEmailId")
"""

TOP_EMAILS_BY_EVENTS_SQL = """
WITH counts AS (SELECT "resendEmailId", count(*) AS events FROM email_events GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, "resendEmailId") AS INTEGER) AS rank, "resendEmailId", events,
       events::DOUBLE / (SELECT count(*) FROM email_events) AS share
FROM counts ORDER BY events DESC, "resendEmailId" LIMIT 20
"""

QUEUE_STATUS_DISTRIBUTION_SQL = """
SELECT CAST(date_trunc('month', "createdAt" AT TIME ZONE 'UTC') AS DATE) AS month, "categoryId", "statusId",
       count(*) AS emails
FROM email_queue GROUP BY ALL
"""

EVENTS_PER_EMAIL_HISTOGRAM_SQL = """
SELECT events, count(*) AS emails FROM (
  SELECT "resendEmailId", count(*) AS events FROM email_events GROUP BY 1
) GROUP BY events
"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', "webhookReceivedAt" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS "windowStart",
       (date_trunc('hour', "webhookReceivedAt" AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS "windowEnd",
       "statusId", count(*) AS events
FROM email_events GROUP BY ALL
"""

UNSUBSCRIBES_AFTER_REACTIVATION_SQL = """
WITH sent AS (
  SELECT "userId", min("lastEmailSentAt") AS "emailSentAt" FROM email_queue
  WHERE "categoryId" = 43 AND "statusId" IN (4, 6, 7, 8, 9) AND "userId" IS NOT NULL
  GROUP BY 1 HAVING min("lastEmailSentAt") IS NOT NULL
), recorded AS (
  SELECT lower("messageId") AS k, min("createdAt") AS at FROM unsubscribes GROUP BY 1
), hits AS (
  SELECT q."userId", r.at FROM email_queue q JOIN recorded r ON lower(q."messageId") = r.k
  WHERE q."userId" IS NOT NULL
)
SELECT s."userId", s."emailSentAt", min(h.at) AS "firstUnsubscribedAt",
       (epoch_us(min(h.at)) - epoch_us(s."emailSentAt")) / 1000000.0 / 3600.0 AS "hoursToUnsubscribe"
FROM sent s JOIN hits h ON h."userId" = s."userId"
WHERE h.at >= s."emailSentAt" AND h.at <= s."emailSentAt" + INTERVAL 168 HOUR
GROUP BY s."userId", s."emailSentAt"
"""

COMPLAINT_RATE_BY_CATEGORY_DAY_SQL = f"""
WITH {FLAGS}
SELECT q."categoryId", CAST(q."createdAt" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS sent,
       count(*) FILTER (WHERE f.s7) AS bounced, count(*) FILTER (WHERE f.s6) AS complained,
       count(*) FILTER (WHERE f.s7)::DOUBLE / count(*) AS "bounceRate",
       count(*) FILTER (WHERE f.s6)::DOUBLE / count(*) AS "complaintRate"
FROM email_queue q LEFT JOIN flags f ON f.rid = q."resendEmailId"
WHERE q."createdAt" IS NOT NULL AND q."resendEmailId" IS NOT NULL
GROUP BY ALL
"""
