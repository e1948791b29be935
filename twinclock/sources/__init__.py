"""I/O for raw feeds, hour-partitioned tables and scratch space."""
