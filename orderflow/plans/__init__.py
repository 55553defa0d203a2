"""Plans: delivery planning and the published reports built on the backlog."""
