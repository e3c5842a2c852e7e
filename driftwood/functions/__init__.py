"""Column -> Column functions, all native Spark expressions unless noted."""
