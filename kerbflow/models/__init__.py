"""ML models. Each job trains on historical data, saves the model, and scores held-out rows with the saved copy."""
