"""Models trained on the catalogue: ratings, recommendations, groups and segments."""
