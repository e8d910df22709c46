"""Domain-independent operators designed to handle key skew."""
