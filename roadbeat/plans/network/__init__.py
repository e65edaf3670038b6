"""Graph analysis of the road network."""
