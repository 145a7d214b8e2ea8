"""Readers and writers for run partitions, input files, catalog tables and versioned tables."""
