"""Column expressions for ratings, times, titles and raw text, using Spark's built-in functions."""
