"""Structured Streaming jobs: the warehouse kept up to date as files arrive."""
