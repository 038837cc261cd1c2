"""Historical reports on stations, roads, counters and feed health."""
