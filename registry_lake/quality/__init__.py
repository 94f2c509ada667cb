"""Data quality audits for source errors and issues that the load would otherwise mask."""
