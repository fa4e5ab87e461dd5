"""Models that are trained with MLlib, saved as tables and loaded from those tables for scoring."""
