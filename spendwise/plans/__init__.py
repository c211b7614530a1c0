"""Jobs that read and write tables: clean layer, marts, refresh, maintenance, landing."""
