"""Structured Streaming jobs over the ad-click feed and the action stream."""
