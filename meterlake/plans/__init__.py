"""Batch jobs that load, transform and maintain the lake's tables."""
