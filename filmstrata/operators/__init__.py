"""Joins, rankings and set comparisons that stay parallel under heavy key skew."""
