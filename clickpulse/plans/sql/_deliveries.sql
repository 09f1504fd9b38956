-- Building block: one row per event id.
SELECT DISTINCT event_id, pipeline_id, sent_ms, send_ok, processed_ms FROM delivery_log
