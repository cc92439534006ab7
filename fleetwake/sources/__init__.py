"""Readers and writers for upload folders, profile files, input tables, report stores and versioned tables."""
