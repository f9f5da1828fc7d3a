"""Models that are trained on earlier months and score recent ones."""
