"""Reports on spending, latency, reliability, safety and adoption."""
