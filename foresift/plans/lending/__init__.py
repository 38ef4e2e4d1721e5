"""Consumer loans: point-in-time features, defaults and fraud."""
