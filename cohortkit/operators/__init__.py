"""Operators: DataFrame-to-DataFrame building blocks of cohort work."""
