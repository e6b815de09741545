"""Analytics and dashboard queries over the published tables."""
