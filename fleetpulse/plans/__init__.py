"""Composed jobs: read the tables under a folder, run the operators, write or return results."""
