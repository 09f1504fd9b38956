-- Messages the lenient consumer refuses, with the first reason.
SELECT partition_id, msg_offset, reason, value_text FROM {{_lenient}} l WHERE reason IS NOT NULL
