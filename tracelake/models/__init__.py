"""Models fitted to the reports: forecasting, classification, clustering and anomaly scoring."""
