"""Data sources: input tables, cube requests and responses, JSON-stat documents and CSV files of shares."""
