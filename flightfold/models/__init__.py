"""Models for delay prediction, passenger estimation and feed anomaly detection."""
