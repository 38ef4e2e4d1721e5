"""Revenue planning and trading volumes."""
