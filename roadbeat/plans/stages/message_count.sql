SELECT count(*) AS total_messages FROM position_messages
