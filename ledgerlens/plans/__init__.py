"""Runnable jobs: model refresh, scheduled runs and the query catalog."""
