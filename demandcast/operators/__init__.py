"""DataFrame-to-DataFrame building blocks of the forecasting jobs."""
