SELECT * FROM renamed ORDER BY time
