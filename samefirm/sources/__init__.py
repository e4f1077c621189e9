"""Readers and writers: delivered files, job inputs, result files and stored tables."""
