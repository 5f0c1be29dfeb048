"""Models fitted to the event log: ratings, predictions, segments and forecasts."""
