"""Models trained on payment data: predictions, segments, recommendations, forecasts and anomaly scores."""
