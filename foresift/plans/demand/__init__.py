"""Weekly demand and forecasts per store and product."""
