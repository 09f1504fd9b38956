-- Users of each first-seen day who are active again n days later.
WITH a AS (
  SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS day
  FROM {{_messages}} m WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_date FROM a GROUP BY user_id),
s AS (SELECT cohort_date, count(*) AS size FROM c GROUP BY cohort_date)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_number, count(*) AS users,
       count(*) / any_value(size) AS share
FROM a JOIN c USING (user_id) JOIN s USING (cohort_date)
GROUP BY 1, 2
