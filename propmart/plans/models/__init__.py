"""Models trained on sales data: valuation, room counts, market segments, forecasts and anomalies."""
