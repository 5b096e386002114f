"""Feature preparation, training, scoring and forecasting over DataFrames."""
