"""Reports on the least-occupied, busiest and fastest links."""
