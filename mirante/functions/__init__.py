"""Column functions. As in ``pyspark.sql.functions``, they take a column or column name and return a column."""
