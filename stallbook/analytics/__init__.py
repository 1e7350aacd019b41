"""Exploratory queries and business metrics, organised by subject area.

These queries report on the source tables without cleaning them. Unless stated otherwise, all
order statuses are included, and duplicate rows count as they would in a plain join. To avoid
the actual join fan-out, each side is pre-aggregated to one row per join key and the row counts
are multiplied (see ``stallbook.operators.joins``).
"""
