"""Readers and writers: the landing zone, the table warehouse, JSON export and JDBC."""
