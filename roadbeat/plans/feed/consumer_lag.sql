WITH latest AS (
    SELECT group_id, msg_partition, next_offset AS committed_offset FROM consumer_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, msg_partition ORDER BY committed_at DESC, next_offset DESC
    ) = 1
),
seen AS (
    SELECT *, coalesce(msg_offset >= committed_offset, true) AS unread
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT group_id) FROM latest)) AS group_id
        FROM message_texts
    )
    LEFT JOIN latest USING (group_id, msg_partition)
)
SELECT group_id, msg_partition, committed_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (unread) AS unread_messages, min(broker_ts) FILTER (unread) AS oldest_unread,
    coalesce(committed_offset > max(msg_offset) + 1, false) AS past_end
FROM seen GROUP BY group_id, msg_partition, committed_offset
