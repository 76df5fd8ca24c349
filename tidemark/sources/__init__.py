"""Reading the tables and the message stream; writing to existing tables."""
