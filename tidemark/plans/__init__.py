"""Named queries over a folder of tables, and batch jobs with their writes."""
