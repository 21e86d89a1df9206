"""Writers for files, topics and search indexes, batch or streaming."""
