"""Structured Streaming jobs that keep the sales fact and monthly KPIs current."""
