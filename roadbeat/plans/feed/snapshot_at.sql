SELECT * FROM renamed WHERE time = 300 AND link IS DISTINCT FROM 'waiting_at_origin_node'
