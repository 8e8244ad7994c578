"""Training-data operators: near-duplicate detection, packing, extraction, filters and tokens."""
