"""Column expressions for strings, numbers, timestamps, reporting periods, hashes and HTML."""
