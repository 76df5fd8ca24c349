"""Column expressions: the record codec, Base64 lines, event-time parsing and formatting."""
