"""Readers for the stores a job can name: files, folders, Parquet, text, topics and indexes."""
