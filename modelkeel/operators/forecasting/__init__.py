"""Time series forecasting with a separate model per series."""
