"""Whole jobs: each function reads named tables under a root folder and
returns the job's result as a DataFrame."""
