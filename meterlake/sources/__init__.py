"""Data sources and sinks: topics, stored tables, archives and scratch space."""
