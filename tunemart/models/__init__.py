"""Models trained on the event log: recommendations, propensities, segments and forecasts."""
