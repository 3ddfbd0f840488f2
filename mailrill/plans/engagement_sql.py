"""Reference SQL for the engagement reports, for the archived tables that end on 2025-09-01."""

AS_OF = "TIMESTAMPTZ '2025-09-01 00:00:00+00'"

ENGAGED = """engaged AS (
  SELECT "resendEmailId", "webhookReceivedAt" AS at FROM email_events WHERE "statusId" IN (8, 9)
)"""

RETENTION_COHORTS_SQL = f"""
WITH {ENGAGED}, months AS (
  SELECT CAST(m AS DATE) AS month FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2025-08-01', INTERVAL 1 MONTH) t(m)
), users AS (
  SELECT "userId", CAST(date_trunc('month', min("createdAt")) AS DATE) AS cohort
  FROM email_queue WHERE "userId" IS NOT NULL GROUP BY 1
), sizes AS (
  SELECT cohort, count(*) AS users FROM users WHERE cohort <= DATE '2025-08-01' GROUP BY 1
), active AS (
  SELECT u.cohort, CAST(date_trunc('month', e.at) AS DATE) AS month, count(DISTINCT u."userId") AS active
  FROM users u JOIN email_queue q ON q."userId" = u."userId" JOIN engaged e ON e."resendEmailId" = q."resendEmailId"
  GROUP BY 1, 2
)
SELECT s.cohort, CAST(date_diff('month', s.cohort, m.month) AS INTEGER) AS "monthsSince", s.users,
       coalesce(a.active, 0) AS active, coalesce(a.active, 0) / CAST(s.users AS DOUBLE) AS share
FROM sizes s JOIN months m ON m.month >= s.cohort
LEFT JOIN active a ON a.cohort = s.cohort AND a.month = m.month
"""

SEND_FREQUENCY_SQL = """
WITH emails AS (
  SELECT id, "userId", "resendEmailId", "messageId", "createdAt" FROM email_queue
  WHERE "userId" IS NOT NULL AND "resendEmailId" IS NOT NULL AND "createdAt" IS NOT NULL
), prior AS (
  SELECT a.id, count(b.id) AS "priorEmails"
  FROM emails a LEFT JOIN emails b ON b."userId" = a."userId"
   AND b."createdAt" < a."createdAt" AND b."createdAt" >= a."createdAt" - INTERVAL 168 HOUR
  GROUP BY 1
), flagged AS (
  SELECT p."priorEmails",
         e."resendEmailId" IN (SELECT "resendEmailId" FROM email_events WHERE "statusId" IN (8, 9)) AS opened,
         e."resendEmailId" IN (SELECT "resendEmailId" FROM email_events WHERE "statusId" = 6) AS complained,
         coalesce(lower(e."messageId") IN (SELECT lower("messageId") FROM unsubscribes), false) AS unsubscribed
  FROM prior p JOIN emails e ON e.id = p.id
)
SELECT "priorEmails", count(*) AS emails, count(*) FILTER (opened) AS opened, count(*) FILTER (complained) AS complained,
       count(*) FILTER (unsubscribed) AS unsubscribed, count(*) FILTER (opened) / CAST(count(*) AS DOUBLE) AS "openRate",
       count(*) FILTER (unsubscribed) / CAST(count(*) AS DOUBLE) AS "unsubscribeRate"
FROM flagged GROUP BY 1
"""

BONUS_LIFT_SQL = f"""
WITH {ENGAGED}, users AS (
  SELECT "userId", min("bonusStartAt") AS start FROM reactivation_campaign GROUP BY 1
  HAVING min("bonusStartAt") + INTERVAL 168 HOUR <= {AS_OF}
), spans AS (
  SELECT DISTINCT u."userId", q."resendEmailId", e.at >= u.start AS during
  FROM users u JOIN email_queue q ON q."userId" = u."userId" AND q."categoryId" IS DISTINCT FROM 43
  JOIN engaged e ON e."resendEmailId" = q."resendEmailId"
   AND e.at >= u.start - INTERVAL 168 HOUR AND e.at < u.start + INTERVAL 168 HOUR
), counts AS (
  SELECT u."userId", u.start, count(*) FILTER (NOT s.during) AS before, count(*) FILTER (s.during) AS during
  FROM users u LEFT JOIN spans s ON s."userId" = u."userId" GROUP BY 1, 2
)
SELECT CAST(date_trunc('month', start) AS DATE) AS month, count(*) AS users, count(*) FILTER (before > 0) AS "activeBefore",
       count(*) FILTER (during > 0) AS "activeDuring", sum(before) AS "emailsBefore", sum(during) AS "emailsDuring"
FROM counts GROUP BY 1
"""

VOLUME_DROPS_SQL = f"""
WITH distinct_events AS (
  SELECT DISTINCT "resendEmailId", "statusId", "webhookReceivedAt" FROM email_events
), counts AS (
  SELECT date_trunc('hour', "webhookReceivedAt") AS hour, count(*) AS n FROM distinct_events GROUP BY 1
), hours AS (
  SELECT DISTINCT hour + INTERVAL 168 HOUR AS hour FROM counts
), judged AS (
  SELECT h.hour, coalesce(c.n, 0) AS events, (a.n + b.n + d.n + e.n) / 4.0 AS expected
  FROM hours h LEFT JOIN counts c ON c.hour = h.hour
  JOIN counts a ON a.hour = h.hour - INTERVAL 168 HOUR JOIN counts b ON b.hour = h.hour - INTERVAL 336 HOUR
  JOIN counts d ON d.hour = h.hour - INTERVAL 504 HOUR JOIN counts e ON e.hour = h.hour - INTERVAL 672 HOUR
)
SELECT hour, events, CAST(expected AS DOUBLE) AS expected FROM judged WHERE hour < {AS_OF} AND events < expected / 2
"""

AT_RISK_USERS_SQL = f"""
WITH {ENGAGED}, lasts AS (
  SELECT q."userId", max(e.at) AS "lastEngagedAt"
  FROM email_queue q JOIN engaged e ON e."resendEmailId" = q."resendEmailId"
  WHERE q."userId" IS NOT NULL AND e.at < {AS_OF} GROUP BY 1
), suppressed AS (
  SELECT "userId" FROM email_queue WHERE "userId" IS NOT NULL AND (
    "resendEmailId" IN (SELECT "resendEmailId" FROM email_events WHERE "statusId" IN (6, 7))
    OR lower("messageId") IN (SELECT lower("messageId") FROM unsubscribes))
)
SELECT "userId", "lastEngagedAt" FROM lasts
WHERE "lastEngagedAt" < {AS_OF} - INTERVAL 60 DAY
  AND "userId" NOT IN (SELECT "userId" FROM reactivation_campaign) AND "userId" NOT IN (SELECT "userId" FROM suppressed)
"""

BEST_SEND_HOUR_SQL = """
WITH opened AS (
  SELECT "resendEmailId", CAST(extract('hour' FROM min("webhookReceivedAt")) AS INTEGER) AS hour
  FROM email_events WHERE "statusId" IN (8, 9) GROUP BY 1
), emails AS (
  SELECT DISTINCT q."userId", q."resendEmailId", o.hour
  FROM email_queue q JOIN opened o ON o."resendEmailId" = q."resendEmailId" WHERE q."userId" IS NOT NULL
), overall AS (
  SELECT hour, count(*) AS total, row_number() OVER (ORDER BY count(*) DESC, hour) AS place FROM emails GROUP BY 1
), counts AS (
  SELECT "userId", hour, count(*) AS emails FROM emails GROUP BY 1, 2
), ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY "userId" ORDER BY c.emails DESC, o.total DESC, c.hour) AS place
  FROM counts c JOIN overall o ON o.hour = c.hour
)
SELECT u."userId", coalesce(r.hour, (SELECT hour FROM overall WHERE place = 1)) AS "bestHour", coalesce(r.emails, 0) AS emails
FROM (SELECT DISTINCT "userId" FROM email_queue WHERE "userId" IS NOT NULL) u
LEFT JOIN ranked r ON r."userId" = u."userId" AND r.place = 1
"""

SUBJECT_LINE_TEST_SQL = """
WITH emails AS (
  SELECT "categoryId", subject,
         "resendEmailId" IN (SELECT "resendEmailId" FROM email_events WHERE "statusId" IN (8, 9)) AS opened
  FROM email_queue WHERE "resendEmailId" IS NOT NULL
), lines AS (
  SELECT "categoryId", subject, count(*) AS emails, count(*) FILTER (opened) AS opened FROM emails GROUP BY 1, 2
), compared AS (
  SELECT *, sum(emails) OVER (PARTITION BY "categoryId") AS total, sum(opened) OVER (PARTITION BY "categoryId") AS total_opened FROM lines
), rates AS (
  SELECT *, opened / CAST(emails AS DOUBLE) AS rate, CAST(total - emails AS BIGINT) AS others,
         CASE WHEN total > emails THEN CAST(total_opened - opened AS DOUBLE) / CAST(total - emails AS DOUBLE) END AS other_rate,
         CAST(total_opened AS DOUBLE) / CAST(total AS DOUBLE) AS p
  FROM compared
)
SELECT "categoryId", subject, emails, opened, rate AS "openRate", others, other_rate AS "otherOpenRate",
       CASE WHEN others > 0 AND p > 0 AND p < 1
            THEN (rate - other_rate) / sqrt(p * (1 - p) * (1 / CAST(emails AS DOUBLE) + 1 / CAST(others AS DOUBLE))) END AS "zScore"
FROM rates
"""

REACTIVATION_OUTCOMES_SQL = f"""
WITH {ENGAGED}, users AS (
  SELECT "userId", min("bonusStartAt") AS start FROM reactivation_campaign WHERE "userId" IS NOT NULL GROUP BY 1
), again AS (
  SELECT DISTINCT u."userId" FROM users u
  JOIN email_queue q ON q."userId" = u."userId" AND q."categoryId" IS DISTINCT FROM 43
  JOIN engaged e ON e."resendEmailId" = q."resendEmailId" AND e.at >= u.start AND e.at < {AS_OF}
), counts AS (
  SELECT count(*) AS enrolled,
         count(*) FILTER ("userId" IN (SELECT "userId" FROM email_queue WHERE "categoryId" = 43)) AS queued,
         count(*) FILTER ("userId" IN (SELECT "userId" FROM email_queue WHERE "categoryId" = 43 AND "statusId" IN (4, 6, 7, 8, 9))) AS sent,
         count(start) AS started,
         count(*) FILTER ("userId" IN (SELECT "userId" FROM again)) AS again,
         count(*) FILTER ("userId" IN (
           SELECT "userId" FROM email_queue WHERE lower("messageId") IN (SELECT lower("messageId") FROM unsubscribes))) AS gone
  FROM users
), stages AS (
  SELECT 'enrolled' AS stage, enrolled AS users FROM counts UNION ALL SELECT 'queued', queued FROM counts
  UNION ALL SELECT 'sent', sent FROM counts UNION ALL SELECT 'bonus_started', started FROM counts
  UNION ALL SELECT 'engaged_again', again FROM counts UNION ALL SELECT 'unsubscribed', gone FROM counts
)
SELECT stage, users, users / CAST((SELECT enrolled FROM counts) AS DOUBLE) AS share FROM stages
"""
