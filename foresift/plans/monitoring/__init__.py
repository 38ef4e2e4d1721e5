"""Monitoring jobs for deployed classifiers and their prediction logs."""
