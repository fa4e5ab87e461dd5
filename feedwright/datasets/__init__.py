"""Cleaned datasets built from the raw feeds: events, actions, authors, items and feedback."""
