"""Job definitions. Each job takes a SparkSession and a data directory and returns a DataFrame.

Jobs that can be expressed in SQL have an equivalent query next to them, in ``sql/<job>.sql``.
"""
