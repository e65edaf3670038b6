"""Traffic flow analysis based on the positions of all vehicles."""
