"""Models trained on the logs: IP scoring and clustering, traffic forecasting and account anomaly detection."""
