-- Each distinct message's event time.
SELECT partition_id, msg_offset, event_ts FROM {{_messages}} m
