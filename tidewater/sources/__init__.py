"""Readers and writers: text exports, files, catalog registration and JDBC."""
