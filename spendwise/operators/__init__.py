"""``DataFrame -> DataFrame`` operators: cleaning, marts, quality, analytics."""
