"""Approximate metrics with bounded error, computed from fixed-size mergeable sketches or exactly when cheaper."""
