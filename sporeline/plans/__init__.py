"""Whole jobs: chains of operators with their outputs written where a data team keeps them."""
