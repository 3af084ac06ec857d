"""Models trained on log entries: robot detection, visitor segmentation, forecasting and recommendations."""
