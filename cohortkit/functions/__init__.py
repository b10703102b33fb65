"""Column functions: the normal distribution and its quantile, and date and age helpers."""
