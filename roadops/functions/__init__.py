"""Column expressions for times, text, flags and coordinates."""
