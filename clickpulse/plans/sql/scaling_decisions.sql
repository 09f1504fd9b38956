-- The scaling rule walked tick by tick per pipeline with a recursive CTE:
-- replicas 1..15, up above 1.0 twice, down below 0.35 three times, steps of
-- one, 60 s cooldown; an undefined risk clears both counters.
WITH RECURSIVE s AS (
  SELECT pipeline_id, tick_ms, risk, replicas,
         row_number() OVER (PARTITION BY pipeline_id ORDER BY tick_ms) AS n
  FROM {{risk_scores}} r),
walk AS (
  SELECT pipeline_id, CAST(0 AS BIGINT) AS n, CAST(NULL AS BIGINT) AS tick_ms, CAST(NULL AS DOUBLE) AS risk,
         CAST(NULL AS INTEGER) AS replicas, CAST(NULL AS INTEGER) AS desired, CAST(NULL AS VARCHAR) AS action,
         0 AS up_hits, 0 AS down_hits, CAST(NULL AS BIGINT) AS cooldown_until
  FROM (SELECT DISTINCT pipeline_id FROM s) p
  UNION ALL
  SELECT x.pipeline_id, x.n, x.tick_ms, x.risk, x.replicas, x.desired, x.action,
         CASE WHEN x.action IN ('scale_up', 'scale_down') THEN 0 ELSE x.u END,
         CASE WHEN x.action IN ('scale_up', 'scale_down') THEN 0 ELSE x.d END,
         CASE WHEN x.action IN ('scale_up', 'scale_down') THEN x.tick_ms + 60000 ELSE x.cooldown_until END
  FROM (
    SELECT y.*,
           CASE WHEN y.in_cd THEN 'cooldown'
                WHEN y.desired > y.replicas THEN 'scale_up'
                WHEN y.desired < y.replicas THEN 'scale_down'
                ELSE 'hold' END AS action
    FROM (
      SELECT z.*,
             CASE WHEN z.in_cd THEN z.replicas
                  WHEN z.up AND z.u >= 2 THEN least(15, z.replicas + 1)
                  WHEN z.down AND z.d >= 3 THEN greatest(1, z.replicas - 1)
                  ELSE z.replicas END AS desired
      FROM (
        SELECT c.*,
               CASE WHEN c.in_cd THEN c.prev_up WHEN c.up THEN c.prev_up + 1 ELSE 0 END AS u,
               CASE WHEN c.in_cd THEN c.prev_down WHEN c.down THEN c.prev_down + 1 ELSE 0 END AS d
        FROM (
          SELECT s.pipeline_id, s.n, s.tick_ms, s.risk, s.replicas,
                 w.up_hits AS prev_up, w.down_hits AS prev_down, w.cooldown_until,
                 coalesce(w.cooldown_until IS NOT NULL AND s.tick_ms < w.cooldown_until, false) AS in_cd,
                 coalesce(s.risk > 1.0, false) AS up,
                 NOT coalesce(s.risk > 1.0, false) AND coalesce(s.risk < 0.35, false) AS down
          FROM walk w JOIN s ON s.pipeline_id = w.pipeline_id AND s.n = w.n + 1
        ) c
      ) z
    ) y
  ) x)
SELECT pipeline_id, tick_ms, risk, replicas, desired, action, up_hits, down_hits
FROM walk WHERE n >= 1
