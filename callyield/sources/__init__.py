"""Data sources: CSV files, message topics and stored captures of both."""
