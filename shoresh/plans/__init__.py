"""Named jobs. Each takes a SparkSession and the folder holding the Parquet tables, reads
the tables it needs lazily and returns one DataFrame; parameters have the page defaults."""
