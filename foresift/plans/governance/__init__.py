"""Governance jobs for the catalog of datasets, projects, models and deployments."""
