"""Analyst queries over stored tables: rankings, screens, searches and financial statements."""
