"""Reference SQL for the campaign queries, written for DuckDB over the same tables."""

AS_OF = "TIMESTAMPTZ '2025-09-01 00:00:00+00'"

QUALIFYING = """qualifying AS (
  SELECT * FROM email_queue WHERE "categoryId" = 43 AND "statusId" IN (4, 6, 7, 8, 9)
), send_times AS (
  SELECT "userId", min("lastEmailSentAt") AS "emailSentAt", count(*) AS emails
  FROM qualifying WHERE "userId" IS NOT NULL GROUP BY "userId"
)"""

FILTER_CAMPAIGN_EMAILS_SQL = """
SELECT id, "userId", "statusId", "lastEmailSentAt" FROM email_queue
WHERE "categoryId" = 43 AND "statusId" IN (4, 6, 7, 8, 9)
"""

FILTER_UNSTAMPED_CAMPAIGN_SQL = """
SELECT * FROM reactivation_campaign WHERE "emailSentAt" IS NULL
"""

CAMPAIGN_SEND_TIMES_SQL = f"""
WITH {QUALIFYING}
SELECT * FROM send_times
WHERE "userId" IN (SELECT "userId" FROM reactivation_campaign WHERE "emailSentAt" IS NULL)
"""

BONUS_WINDOW_SQL = f"""
WITH {QUALIFYING}
SELECT "userId", "emailSentAt" AS "bonusStartAt", "emailSentAt" + INTERVAL 168 HOUR AS "bonusExpiresAt"
FROM send_times
WHERE "userId" IN (SELECT "userId" FROM reactivation_campaign WHERE "emailSentAt" IS NULL)
"""

SYNC_CAMPAIGN_TIMESTAMPS_SQL = f"""
WITH {QUALIFYING}, joined AS (
  SELECT c.*, s."emailSentAt" AS sent, (c."emailSentAt" IS NULL AND s."userId" IS NOT NULL) AS stamp
  FROM reactivation_campaign c LEFT JOIN send_times s ON s."userId" = c."userId"
)
SELECT "userId",
       CASE WHEN stamp THEN sent ELSE "emailSentAt" END AS "emailSentAt",
       CASE WHEN stamp THEN sent ELSE "bonusStartAt" END AS "bonusStartAt",
       CASE WHEN stamp THEN sent + INTERVAL 168 HOUR ELSE "bonusExpiresAt" END AS "bonusExpiresAt",
       CASE WHEN stamp THEN {AS_OF} ELSE "updatedAt" END AS "updatedAt"
FROM joined
"""

ACTIVE_BONUS_USERS_SQL = f"""
WITH snapshot AS ({SYNC_CAMPAIGN_TIMESTAMPS_SQL}), running AS (
  SELECT * FROM snapshot
  WHERE "bonusStartAt" <= TIMESTAMPTZ '2025-08-28 00:00:00+00'
    AND TIMESTAMPTZ '2025-08-28 00:00:00+00' < "bonusExpiresAt"
)
SELECT "userId", "bonusStartAt", "bonusExpiresAt" FROM (
  SELECT *, row_number() OVER (PARTITION BY "userId" ORDER BY "bonusStartAt" DESC, "bonusExpiresAt" DESC) AS rn
  FROM running
) WHERE rn = 1
"""

CAMPAIGN_ELIGIBILITY_REPORT_SQL = f"""
WITH {QUALIFYING}, classes AS (
  SELECT c."userId",
         CASE WHEN c."emailSentAt" IS NOT NULL THEN 'already_stamped'
              WHEN s."userId" IS NOT NULL AND s."emailSentAt" IS NOT NULL THEN 'stamped'
              WHEN s."userId" IS NOT NULL THEN 'stamped_null_time'
              ELSE 'no_qualifying_email' END AS class
  FROM reactivation_campaign c LEFT JOIN send_times s ON s."userId" = c."userId"
)
SELECT class, count(*) AS rows, count(DISTINCT "userId") AS users FROM classes GROUP BY class
"""
