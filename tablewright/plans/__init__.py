"""Jobs over the raw input tables.  Each job takes ``(spark, base_dir)``, reads
the tables stored there, runs on Spark and returns its result DataFrame; jobs
whose purpose includes maintaining tables also write them under the session's
warehouse folder (see ``tablewright.session``)."""
