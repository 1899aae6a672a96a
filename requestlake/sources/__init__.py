"""Data sources: paginated sources, their response logs, and the landing folder."""
