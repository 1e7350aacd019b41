"""Machine learning models for late delivery risk, repeat purchases and customer segmentation.

Results are deterministic regardless of how the input is partitioned.
"""
