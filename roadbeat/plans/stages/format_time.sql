SELECT doc_id, time,
    strftime(make_timestamp(epoch_us(stored_at)), '%d/%m/%Y %H:%M:%S') AS stored_time
FROM link_stats
