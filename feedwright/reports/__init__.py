"""Engagement metrics by day, recommender, content, author and tag."""
