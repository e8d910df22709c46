"""Machine learning jobs. To avoid target leakage, no prediction uses its own row's label."""
