"""Game results, standings, ratings and league structure."""
