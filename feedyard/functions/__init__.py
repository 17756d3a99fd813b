"""Column-level building blocks: parsing, text cleaning and hashing."""
