SELECT * REPLACE (make_timestamp(epoch_us(stored_at)) AS stored_at) FROM link_stats
