"""Models trained on the fact tables: team ratings, win probability, playing roles and styles."""
