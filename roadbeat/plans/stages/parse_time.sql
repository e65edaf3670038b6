SELECT doc_id, time, event_time FROM stats
