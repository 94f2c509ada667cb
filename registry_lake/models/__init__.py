"""Models trained on registry data."""
