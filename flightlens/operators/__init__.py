"""Reusable DataFrame transformations: cleaning, ordering, sampling and graph algorithms."""
