WITH latest AS (
    SELECT msg_partition, next_offset FROM consumer_commits WHERE group_id = 'my-group'
    QUALIFY row_number() OVER (
        PARTITION BY msg_partition ORDER BY committed_at DESC, next_offset DESC
    ) = 1
),
starts AS (
    SELECT msg_partition, CASE
        WHEN next_offset BETWEEN min(msg_offset) AND max(msg_offset) + 1 THEN next_offset
        ELSE min(msg_offset)
    END AS start_offset
    FROM position_messages LEFT JOIN latest USING (msg_partition)
    GROUP BY msg_partition, next_offset
)
SELECT msg_partition, msg_offset, start_offset, octet_length(value)::INTEGER AS payload_bytes
FROM position_messages JOIN starts USING (msg_partition)
WHERE msg_offset >= start_offset
