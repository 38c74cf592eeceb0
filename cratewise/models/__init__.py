"""Spark ML models trained on the catalog. Their predictions are advisory and never approve a deletion."""
