"""The warehouse plans: dimensions, facts, loads, KPIs, reports and runnable jobs."""
