"""Study requests: the parameterized jobs, each a function of (spark, extract folder)."""
