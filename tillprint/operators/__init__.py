"""General-purpose distributed operators that stay balanced under heavy key skew."""
