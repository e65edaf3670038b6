SELECT nullif(name, '') AS name, dn, nullif(orig, '') AS orig, nullif(dest, '') AS dest, t,
    nullif(link, '') AS link, if(isnan(x), NULL, x) AS x, if(isnan(s), NULL, s) AS s,
    if(isnan(v), NULL, v) AS v
FROM trajectories
