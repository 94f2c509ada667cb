"""Business reports on the current state of the registry and its changes over time."""
