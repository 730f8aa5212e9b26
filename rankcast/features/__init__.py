"""Pre-race features: form and standings computed from earlier races only."""
