-- Offset rows with a problem, one row per problem.
WITH o AS (
  SELECT *,
         lag(end_offset) OVER w AS prev_end,
         lag(committed_offset) OVER w AS prev_committed
  FROM group_offsets
  WINDOW w AS (PARTITION BY pipeline_id, partition_id ORDER BY tick_ms))
SELECT pipeline_id, partition_id, tick_ms, 'committed_beyond_end' AS problem FROM o
  WHERE committed_offset > end_offset
UNION ALL
SELECT pipeline_id, partition_id, tick_ms, 'no_commit' FROM o WHERE committed_offset IS NULL
UNION ALL
SELECT pipeline_id, partition_id, tick_ms, 'end_decreased' FROM o WHERE end_offset < prev_end
UNION ALL
SELECT pipeline_id, partition_id, tick_ms, 'committed_decreased' FROM o
  WHERE committed_offset < prev_committed
