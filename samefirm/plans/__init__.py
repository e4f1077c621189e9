"""End-to-end batch jobs, from raw inputs to written outputs."""
