"""Models trained on the cleaned feeds."""
