"""Readers and writers for log directories, lookup files, result files and persisted tables."""
