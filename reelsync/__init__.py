"""Load a film catalogue, keep its search documents current and index their text, on Spark."""
