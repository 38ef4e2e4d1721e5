"""Customer churn jobs."""
