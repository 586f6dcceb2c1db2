"""Analytical queries on bars and rates: trends, stress, market-wide metrics and monetary policy."""
