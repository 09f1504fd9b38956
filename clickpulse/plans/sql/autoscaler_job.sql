-- Signals, risk and recommendation of every pipeline and tick.
SELECT r.pipeline_id, r.tick_ms, r.lag, r.p95_ms, r.in_rate, r.out_rate, r.replicas, r.risk,
       d.desired, d.action, d.up_hits, d.down_hits
FROM {{risk_scores}} r JOIN {{scaling_decisions}} d
  ON d.pipeline_id = r.pipeline_id AND d.tick_ms = r.tick_ms
