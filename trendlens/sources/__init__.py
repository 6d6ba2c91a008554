"""Readers and writers: stored tables, snapshot CSV files, category JSON documents, JDBC."""
