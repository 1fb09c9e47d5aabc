"""Analytics beyond the dashboard: change history, distributions, projections and peer groups."""
