"""Scores learned with ``pyspark.ml``: bot likelihood per account and link prediction."""
