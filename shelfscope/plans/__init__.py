"""Query plan building blocks that keep partitions balanced under key skew."""
