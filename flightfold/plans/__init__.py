"""Domain logic as DataFrame transformations. Batch and streaming jobs persist the results."""
