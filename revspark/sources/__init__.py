"""Readers and writers for the formats the review workload exchanges."""
