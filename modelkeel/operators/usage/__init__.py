"""Usage and performance metrics for model endpoints: tokens, latency, retries and congestion."""
