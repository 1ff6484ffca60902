"""Models that impute missing catalogue values and make recommendations."""
