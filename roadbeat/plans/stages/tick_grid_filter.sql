SELECT * FROM renamed WHERE time IN (SELECT * FROM range(0, 3600, 5))
