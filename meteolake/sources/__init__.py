"""Readers and writers for the bronze landing zone and the partitioned lake tables."""
