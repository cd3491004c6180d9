"""General-purpose DataFrame operators that give exact results and tolerate data skew."""
