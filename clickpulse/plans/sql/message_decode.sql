-- Each distinct message as UTF-8 text.
SELECT DISTINCT partition_id, msg_offset, decode(value) AS value_text
FROM event_messages
