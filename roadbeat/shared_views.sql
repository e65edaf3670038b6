-- Views that the SQL statements of the jobs have in common, in DuckDB's dialect.
WITH
-- Every readable time text with its moment.
moments AS (
    SELECT time, try_strptime(time, '%d/%m/%Y %H:%M:%S') AS event_time
    FROM (
        SELECT time FROM link_stats
        UNION SELECT time FROM raw_positions
        UNION SELECT start_time FROM report_requests
        UNION SELECT end_time FROM report_requests
    )
    WHERE regexp_full_match(time, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?')
        AND NOT contains(time, '/0000 ')
),
stats AS (
    SELECT link_stats.*, event_time, CASE WHEN isfinite(vspeed) THEN vspeed END AS finite_speed
    FROM link_stats LEFT JOIN moments USING (time)
),
raw AS (
    SELECT raw_positions.* REPLACE (make_timestamp(epoch_us(stored_at)) AS stored_at), event_time
    FROM raw_positions LEFT JOIN moments USING (time)
),
-- Link statistics with a usable speed, merged per time and per minute.
road_stats AS (
    SELECT * FROM stats JOIN road_links USING (link)
    WHERE event_time IS NOT NULL AND finite_speed >= 0
),
observations AS (
    SELECT link, event_time, sum(vcount)::BIGINT AS vcount,
        sum(vspeed * vcount) / sum(vcount) AS speed
    FROM road_stats GROUP BY link, event_time
),
minute_speeds AS (
    SELECT link, date_trunc('minute', event_time) AS minute_start,
        sum(vspeed * vcount) / sum(vcount) AS speed
    FROM road_stats GROUP BY ALL
),
-- The topic: as text, as JSON where it is valid, and as typed positions.
message_texts AS (
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(broker_ts)) AS broker_ts, value,
        try(decode(value)) AS text
    FROM position_messages
),
messages AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS content,
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
    FROM message_texts
),
message_fields AS (
    SELECT msg_partition, msg_offset, broker_ts, value, object,
        object ->> 'name' AS name, object ->> 'origin' AS origin,
        object ->> 'destination' AS destination, object ->> 'time' AS time,
        object ->> 'link' AS link,
        CASE WHEN json_type(object, '$.position') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(object ->> 'position' AS FLOAT) END AS position,
        CASE WHEN json_type(object, '$.spacing') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(object ->> 'spacing' AS FLOAT) END AS spacing,
        CASE WHEN json_type(object, '$.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(object ->> 'speed' AS FLOAT) END AS speed
    FROM messages
),
positions AS (
    SELECT *, CASE WHEN isfinite(speed) THEN speed::DOUBLE END AS finite_speed,
        CASE WHEN regexp_full_match(time, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?')
            AND NOT contains(time, '/0000 ')
            THEN try_strptime(time, '%d/%m/%Y %H:%M:%S') END AS event_time
    FROM message_fields
),
-- Trajectories under the message field names, and those of them that get published.
renamed AS (
    SELECT name, orig AS origin, dest AS destination, t AS time, link,
        x AS position, s AS spacing, v AS speed
    FROM trajectories
),
published AS (
    SELECT name, origin, destination, time AS tick, link,
        TIMESTAMP '2024-01-31 23:30:00' + to_seconds(time) AS event_time,
        CASE WHEN isfinite(position) THEN position END AS position,
        CASE WHEN isfinite(spacing) THEN spacing END AS spacing,
        CASE WHEN isfinite(speed) THEN speed END AS speed
    FROM renamed
    WHERE time BETWEEN 0 AND 3595 AND time % 5 = 0
        AND link IS DISTINCT FROM 'waiting_at_origin_node'
),
departed AS (SELECT * FROM trajectories WHERE link IS DISTINCT FROM 'waiting_at_origin_node'),
grid_readings AS (
    SELECT * FROM (SELECT DISTINCT * FROM trajectories) JOIN road_links USING (link)
    WHERE t % 5 = 0 AND isfinite(v) AND v >= 0
),
-- Each vehicle's unbroken runs on one road link, each with the run that follows it.
link_readings AS (
    SELECT name, t, min(link) AS link FROM trajectories SEMI JOIN road_links USING (link)
    GROUP BY name, t HAVING count(DISTINCT link) = 1
),
visits AS (
    SELECT name, link, min(t) AS enter_t, max(t) AS last_t, count(*) AS readings,
        lead(link) OVER in_order AS next_link, lead(min(t)) OVER in_order AS exit_t
    FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY t)
            - row_number() OVER (PARTITION BY name, link ORDER BY t) AS island
        FROM link_readings
    )
    GROUP BY name, link, island
    WINDOW in_order AS (PARTITION BY name ORDER BY min(t))
),
moves AS (
    SELECT visits.*, here.to_node AS left_at, there.from_node AS joined_at
    FROM visits
    JOIN road_links here ON here.link = visits.link
    JOIN road_links there ON there.link = next_link
)
