"""Jobs: each reads landed tables from a data folder, runs operators and returns the
result as a DataFrame. Every job takes ``(spark, data_dir)``; time-dependent jobs also
take ``as_of``."""
