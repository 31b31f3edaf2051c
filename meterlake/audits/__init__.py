"""Data quality audits for missing, duplicate and invalid records in the lake."""
