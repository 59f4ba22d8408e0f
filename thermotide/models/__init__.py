"""Statistical models for the device fleet: regression, forecasting, clustering and scoring."""
