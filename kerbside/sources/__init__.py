"""Data sources and sinks: landed snapshots, topics, tables and JSON documents."""
