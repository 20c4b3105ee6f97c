"""Models for forecasting, gap filling, rescaling, clustering and similarity search."""
