"""Models trained on the telemetry: forecasting, imputation and clustering."""
