"""Weather pipeline: builds raw tables, history, staging views, marts, data tests and dashboards from forecasts."""
