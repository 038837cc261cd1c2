"""The operations dashboard: availability panels and a map, each over a trailing time range."""
