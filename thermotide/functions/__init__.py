"""Column expressions for timestamps, locations, temperatures and JSON payloads."""
