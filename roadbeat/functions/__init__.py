"""Column expressions for timestamp strings, sensor readings, message payloads and CSV lines."""
