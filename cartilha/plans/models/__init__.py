"""Statistical models of assessment results: weighting, clustering, adjusted school scores, risk and forecasting."""
