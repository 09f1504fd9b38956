-- Visits per user: a pause of more than 30 minutes starts a new one.
WITH e AS (
  SELECT * FROM {{_messages}} m WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
s AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE, false) AS starts
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, partition_id, msg_offset)),
n AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (
    PARTITION BY user_id ORDER BY event_ts, partition_id, msg_offset) AS visit FROM s)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'view_product') AS views,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(CAST(price AS DOUBLE)) FILTER (event_type = 'purchase'), 0.0) AS revenue
FROM n GROUP BY user_id, visit
