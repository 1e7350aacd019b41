"""Generic DataFrame operators, independent of the marketplace schema.

Each is designed for skewed inputs, where one key or one group of duplicates accounts for a large
share of the rows.
"""
