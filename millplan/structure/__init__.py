"""Analyses of bill-of-materials structure and of the relationships between shortages."""
