"""Models trained on the shop's historical data. Predictions are out-of-sample."""
