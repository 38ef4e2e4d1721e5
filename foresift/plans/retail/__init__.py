"""Orders and shopping baskets."""
