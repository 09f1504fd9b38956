-- Episodes with P95 above the SLA and the seconds until it recovers.
WITH k AS (SELECT pipeline_id, tick_ms, p95_ms > 1200 AS breach,
                  lag(p95_ms > 1200) OVER (PARTITION BY pipeline_id ORDER BY tick_ms) AS prev_breach
           FROM {{tick_signals}} x WHERE p95_ms IS NOT NULL),
starts AS (SELECT pipeline_id, tick_ms FROM k WHERE breach AND NOT coalesce(prev_breach, false))
SELECT st.pipeline_id, st.tick_ms AS start_tick_ms,
       (SELECT min(k.tick_ms) FROM k WHERE k.pipeline_id = st.pipeline_id
          AND k.tick_ms > st.tick_ms AND NOT k.breach) AS end_tick_ms,
       ((SELECT min(k.tick_ms) FROM k WHERE k.pipeline_id = st.pipeline_id
          AND k.tick_ms > st.tick_ms AND NOT k.breach) - st.tick_ms) / 1000.0 AS recovery_s
FROM starts st
