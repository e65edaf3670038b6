"""Link performance over time, computed from the statistics store."""
