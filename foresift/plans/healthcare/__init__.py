"""Patient and appointment analytics."""
