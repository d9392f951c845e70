"""DataFrame operators: audit rollups, upserts, alerts, checks and reports."""
