"""Schema definitions, and the tables, topics and folders that the jobs read and write."""
