"""Dataset preparation for benchmarks and fine-tuning."""
