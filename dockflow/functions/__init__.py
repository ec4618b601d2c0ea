"""Column builders shared by the operators: time arithmetic on zone-free
timestamps, exact half-up rounding of ratios, and the serving policies."""
