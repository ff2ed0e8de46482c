"""Video pipeline: raw search batches, the cleaned layer, and channel and daily metrics."""
