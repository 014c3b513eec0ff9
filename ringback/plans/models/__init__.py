"""Models trained on call data: predictions, segments, forecasts and anomaly scores."""
