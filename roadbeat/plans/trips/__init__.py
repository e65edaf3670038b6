"""Vehicle-level analyses: trips, routes, stops and driving behaviour."""
