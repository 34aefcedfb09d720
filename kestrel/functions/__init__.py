"""Column functions: calendar, text, term hashing and user functions registered for SQL."""
