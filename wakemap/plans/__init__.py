"""Restartable pipeline stages that persist their results and skip completed work."""
