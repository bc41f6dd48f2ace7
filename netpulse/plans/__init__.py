"""Multi-step plans: preprocessing presets, reports, training and forecasting."""
