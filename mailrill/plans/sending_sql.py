"""Reference SQL for the jobs that decide what goes out."""

SUPPRESSED = """flags AS (
  SELECT q."userId",
         bool_or(q."resendEmailId" IN (SELECT "resendEmailId" FROM email_events WHERE "statusId" = 7)) AS bounced,
         bool_or(q."resendEmailId" IN (SELECT "resendEmailId" FROM email_events WHERE "statusId" = 6)) AS complained,
         bool_or(lower(q."messageId") IN (SELECT lower("messageId") FROM unsubscribes)) AS unsubscribed
  FROM email_queue q WHERE q."userId" IS NOT NULL GROUP BY 1
), suppressed AS (
  SELECT "userId", coalesce(bounced, false) AS bounced, coalesce(complained, false) AS complained,
         coalesce(unsubscribed, false) AS unsubscribed
  FROM flags WHERE bounced OR complained OR unsubscribed
)"""

HELD_EMAILS_SQL = f"""
WITH {SUPPRESSED}
SELECT q.id, q."userId", s.bounced, s.complained, s.unsubscribed
FROM email_queue q JOIN suppressed s ON s."userId" = q."userId" WHERE q."statusId" IN (1, 2)
"""

#: Without the message ids, which are random.
REACTIVATION_EMAILS_SQL = f"""
WITH {SUPPRESSED}
SELECT "userId", 43 AS "categoryId", 1 AS "statusId", TIMESTAMPTZ '2025-09-01 00:00:00+00' AS "createdAt"
FROM reactivation_campaign
WHERE "userId" NOT IN (SELECT "userId" FROM suppressed)
  AND "userId" NOT IN (SELECT "userId" FROM email_queue WHERE "categoryId" = 43 AND "userId" IS NOT NULL)
GROUP BY 1 HAVING count("emailSentAt") = 0
"""
