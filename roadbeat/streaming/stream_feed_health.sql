WITH judged AS (
    SELECT msg_partition, broker_ts, coalesce(
        name <> '' AND link <> '' AND event_time IS NOT NULL
            AND (position IS NOT NULL OR (object ->> 'position') IS NULL)
            AND (spacing IS NOT NULL OR (object ->> 'spacing') IS NULL)
            AND (speed IS NOT NULL OR (object ->> 'speed') IS NULL),
        false
    ) AS accepted,
    CASE WHEN accepted THEN (floor(epoch(broker_ts)) - epoch(event_time))::BIGINT END AS delay
    FROM positions
)
SELECT msg_partition, date_trunc('minute', broker_ts) AS minute_start, count(*) AS messages,
    count(*) FILTER (NOT accepted) AS rejected, count(*) FILTER (delay > 60) AS late,
    max(delay) AS max_delay
FROM judged GROUP BY ALL
