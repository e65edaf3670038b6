WITH latest AS (
    SELECT msg_partition, next_offset FROM consumer_commits WHERE group_id = 'my-group'
    QUALIFY row_number() OVER (
        PARTITION BY msg_partition ORDER BY committed_at DESC, next_offset DESC
    ) = 1
),
bounds AS (
    SELECT msg_partition,
        CASE WHEN next_offset BETWEEN min(msg_offset) AND max(msg_offset) + 1 THEN next_offset
            ELSE min(msg_offset) END AS start,
        max(msg_offset) FILTER (broker_ts < TIMESTAMP '2024-02-01 06:00:00') AS last_of_first,
        max(msg_offset) FILTER (broker_ts < TIMESTAMP '2024-02-01 12:00:00') AS last_of_second
    FROM message_texts LEFT JOIN latest USING (msg_partition)
    GROUP BY msg_partition, next_offset
),
delivered AS (
    SELECT msg_partition, msg_offset,
        CASE WHEN msg_offset <= last_of_first THEN 1 WHEN msg_offset <= last_of_second THEN 2
            ELSE 3 END AS turn
    FROM message_texts JOIN bounds USING (msg_partition) WHERE msg_offset >= start
)
SELECT msg_partition, turn, count(msg_offset) AS messages, min(msg_offset) AS first_offset,
    coalesce(max(max(msg_offset)) OVER so_far + 1, start) AS next_offset,
    (sum(count(msg_offset)) OVER so_far)::BIGINT AS received_so_far
FROM (SELECT *, unnest([1, 2, 3]) AS turn FROM bounds)
LEFT JOIN delivered USING (msg_partition, turn)
GROUP BY msg_partition, turn, start
WINDOW so_far AS (PARTITION BY msg_partition ORDER BY turn)
