"""Table models for each domain, defined as pure DataFrame transformations.

``trips`` and ``weather`` are independent of each other. ``derived`` joins their published tables.
"""
