"""Jobs that train models on historical data and run inference."""
