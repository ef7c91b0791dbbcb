"""Schema definitions, and readers and writers for files, tables, topics and databases."""
