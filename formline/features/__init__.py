"""Pre-game features: game context, and both teams' form and rest days."""
