"""End-to-end jobs. Each public job takes ``(spark, data_dir)``, reads the raw tables
of ``data_dir``, saves the tables its job description names below the session's work
folder, and returns its result as a DataFrame."""
