"""DataFrame-to-DataFrame operators: conform, rollups, reports, sessions,
quality checks and sample data."""
