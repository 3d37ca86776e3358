"""Structured Streaming jobs that keep bronze, silver and daily totals current as files arrive."""
