SELECT name, dn, orig AS origin, dest AS destination, t AS time, link,
    x AS position, s AS spacing, v AS speed
FROM trajectories
