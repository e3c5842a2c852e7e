"""Readers and writers: table scans, lenient CSV-line parsing, file listings and sinks."""
