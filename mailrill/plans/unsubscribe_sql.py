"""Reference SQL for the unsubscribe reports, written for DuckDB over the same tables."""

RECORDED = """recorded AS (
  SELECT lower("messageId") AS k, min("createdAt") AS f, max("createdAt") AS l FROM unsubscribes GROUP BY 1
)"""

UNSUBSCRIBED_USERS_SQL = f"""
WITH {RECORDED}
SELECT q."userId", count(*) AS emails, min(r.f) AS "firstUnsubscribedAt", max(r.l) AS "lastUnsubscribedAt"
FROM email_queue q JOIN recorded r ON lower(q."messageId") = r.k
WHERE q."userId" IS NOT NULL GROUP BY q."userId"
"""

UNSUBSCRIBE_RATE_BY_CATEGORY_SQL = f"""
WITH {RECORDED}
SELECT q."categoryId", count(*) AS emails, count(r.k) AS unsubscribed,
       count(r.k)::DOUBLE / count(*)::DOUBLE AS rate
FROM email_queue q LEFT JOIN recorded r ON lower(q."messageId") = r.k
GROUP BY q."categoryId"
"""

SUPPRESSION_LIST_SQL = f"""
WITH {RECORDED}, per_user AS (
  SELECT q."userId",
         bool_or(EXISTS (SELECT 1 FROM email_events e WHERE e."resendEmailId" = q."resendEmailId" AND e."statusId" = 7)) AS bounced,
         bool_or(EXISTS (SELECT 1 FROM email_events e WHERE e."resendEmailId" = q."resendEmailId" AND e."statusId" = 6)) AS complained,
         bool_or(EXISTS (SELECT 1 FROM recorded r WHERE r.k = lower(q."messageId"))) AS unsubscribed
  FROM email_queue q WHERE q."userId" IS NOT NULL GROUP BY q."userId"
)
SELECT * FROM per_user WHERE bounced OR complained OR unsubscribed
"""

EXTRACT_PATH_TOKEN_SQL = r"""
SELECT "requestId", "rawPath",
       CASE WHEN rest <> '' AND NOT regexp_matches(rest, '[\n\r\x{2028}\x{2029}]') THEN rest END AS token
FROM (
  SELECT "requestId", "rawPath", regexp_extract("rawPath", '(?is)/unsubscribe/(.*)\z', 1) AS rest
  FROM unsubscribe_requests WHERE "rawPath" IS NOT NULL AND "rawPath" <> ''
)
"""
