"""Queries for a three-page dashboard: executive, sales and customer service.

All measures are computed on order facts: orders are deduplicated, sales are payment totals, and
customers are counted by person ID. Every function takes ``Slicers``.
"""
