"""Jobs of ``(spark, data_dir)``: read the raw tables of a folder, run the
operators and return the result; jobs that own a table also write it."""
