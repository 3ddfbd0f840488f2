"""Reference SQL for the archive of settled events, as of 2025-09-01."""

SETTLED_EVENTS_SQL = """
WITH settled AS (
  SELECT "resendEmailId" FROM email_queue WHERE "resendEmailId" IS NOT NULL GROUP BY 1
  HAVING bool_and(coalesce("statusId" IN (6, 7, 8, 9), false) OR coalesce("createdAt" < TIMESTAMPTZ '2025-03-01 00:00:00+00', false))
)
SELECT e.id, CAST(date_trunc('month', e."webhookReceivedAt") AS DATE) AS month
FROM email_events e JOIN settled s ON s."resendEmailId" = e."resendEmailId"
"""

UNDELIVERED_ALERTS_SQL = """
WITH times AS (
  SELECT "resendEmailId", min("webhookReceivedAt") FILTER ("statusId" = 3) AS "sentAt",
         min("webhookReceivedAt") FILTER ("statusId" IN (4, 6, 7, 8, 9)) AS "resolvedAt"
  FROM email_events GROUP BY 1
)
SELECT * FROM times WHERE "sentAt" <= TIMESTAMPTZ '2025-08-31 23:00:00+00'
  AND ("resolvedAt" IS NULL OR "resolvedAt" > "sentAt" + INTERVAL 1 HOUR)
"""
