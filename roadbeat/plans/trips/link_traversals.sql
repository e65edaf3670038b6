SELECT name, (row_number() OVER (PARTITION BY name ORDER BY enter_t))::INTEGER AS visit_no, link,
    enter_t, last_t, readings, next_link, exit_t, exit_t - enter_t AS travel_seconds
FROM visits
