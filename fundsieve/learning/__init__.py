"""Machine learning models for alert outcome prediction, peer group clustering and monthly anomaly detection."""
