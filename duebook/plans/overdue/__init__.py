"""Jobs for overdue invoice reporting."""
