"""Candidate generation (popularity, tags, collaborative filtering) and offline evaluation."""
