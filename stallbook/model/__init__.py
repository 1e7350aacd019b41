"""The analytics model: dimensions, item and order facts, and the persons who placed the orders."""
