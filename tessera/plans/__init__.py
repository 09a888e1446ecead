"""End-to-end jobs over the card and trip tables; each takes ``(spark, data_dir)``."""
