"""Jobs for open items, credits and the aging report."""
