-- Consumer group backlog per pipeline and tick.
SELECT pipeline_id, tick_ms, count(*) AS partitions,
       CAST(sum(CASE WHEN committed_offset IS NOT NULL
                     THEN greatest(end_offset - committed_offset, 0) END) AS BIGINT) AS lag
FROM group_offsets
GROUP BY pipeline_id, tick_ms
