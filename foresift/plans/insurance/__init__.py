"""Car insurance policy analytics."""
