"""Loading dumps into the warehouse, and exporting the warehouse to other systems."""
