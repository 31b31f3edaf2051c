"""Machine learning models trained on call telemetry."""
