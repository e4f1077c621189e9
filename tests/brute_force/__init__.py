"""Slow, pure-Python reference implementations that compute each job's expected test results."""
