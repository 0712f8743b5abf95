"""Models trained on historical flights: prediction, forecasting, clustering, anomaly detection."""
