"""Column-level functions: parsing, scores, labels, keys and message encoding."""
