SELECT link, count(*) AS estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_positions WHERE link IS NOT NULL GROUP BY link
QUALIFY estimate * 500 >= total_rows
