"""Column expressions, and the array routines that run on one Arrow batch inside a task."""
