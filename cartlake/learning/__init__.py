"""Models trained on historical data, for quality checks more precise than fixed thresholds."""
