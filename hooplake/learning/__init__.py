"""Rating, forecasting and player similarity models trained on warehouse tables."""
