"""Scheduled batch jobs. Each takes its as-of time and directories as arguments and is safe to rerun."""
