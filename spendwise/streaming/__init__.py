"""Structured Streaming jobs: continuous cleaning, daily spend and velocity alerts."""
