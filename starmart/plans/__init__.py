"""Composed plans: feed preparation, star building, reports and whole loads."""
