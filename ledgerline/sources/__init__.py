"""Readers and writers: typed table reads, JDBC, partition publishing and stream sources."""
