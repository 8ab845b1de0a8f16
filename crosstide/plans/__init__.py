"""End-to-end jobs that compose operators to turn landed data into stored tables."""
