"""Runnable jobs. Each composes sources and operators and publishes its results to a store."""
