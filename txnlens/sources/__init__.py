"""Readers: landed CSV records, landed JSON bodies, files on shared storage and JDBC tables."""
