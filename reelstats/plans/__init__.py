"""End-to-end jobs: each reads the raw inputs from a folder and returns a result DataFrame."""
