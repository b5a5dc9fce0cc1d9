"""Small Spark ML models that score alleles and calls."""
