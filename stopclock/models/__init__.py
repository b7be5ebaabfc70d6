"""Models trained on the logs: arrival corrections, delay risk, headway forecasts and service profiles."""
