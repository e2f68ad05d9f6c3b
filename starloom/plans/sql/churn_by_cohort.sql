-- Users, cancellations and plays before them, by Monday of the first registration and latest level.
WITH actions AS (SELECT * FROM play_log WHERE userId <> ''),
latest AS (
  SELECT userId, level FROM actions
  QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level DESC NULLS LAST) = 1),
users AS (
  SELECT userId, CAST(date_trunc('week', make_timestamp(min(registration) * 1000)) AS DATE) AS cohort_week,
         min(ts) FILTER (page = 'Cancellation Confirmation') AS left_at
  FROM actions GROUP BY userId),
before AS (
  SELECT userId, left_at, cohort_week,
         (SELECT count(DISTINCT (a.sessionId, a.itemInSession)) FROM actions a
          WHERE a.userId = users.userId AND a.page = 'NextSong' AND a.ts < users.left_at) AS plays
  FROM users)
SELECT cohort_week, level, count(*) AS users, count(left_at) AS churned, count(left_at) / count(*) AS churn_rate,
       avg(plays) FILTER (left_at IS NOT NULL) AS avg_plays_before_churn
FROM before JOIN latest USING (userId)
GROUP BY cohort_week, level
