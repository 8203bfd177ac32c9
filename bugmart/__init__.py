"""Bug-tracker analytics on Spark: load weekly CSV dumps into a versioned star schema for reporting."""
