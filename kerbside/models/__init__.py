"""Models trained on historical data. Each is saved first, then loaded back for inference."""
