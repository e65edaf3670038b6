SELECT doc_id, time, link, vcount, vspeed FROM link_stats
