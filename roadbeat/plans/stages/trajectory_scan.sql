SELECT name, dn, orig, dest, t, link, x, s, v FROM trajectories
