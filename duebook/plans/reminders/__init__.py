"""Reminder runs and the jobs that process their logs."""
