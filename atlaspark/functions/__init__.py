"""Column expressions: parsing, cleaning, labels and scales."""
