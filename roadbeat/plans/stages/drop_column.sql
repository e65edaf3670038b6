SELECT * EXCLUDE (dn) FROM trajectories
