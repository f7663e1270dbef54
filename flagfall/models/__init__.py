"""Trip models: tariff estimation, duration and tip prediction, demand forecasting, zone clustering and anomaly detection."""
