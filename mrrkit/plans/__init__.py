"""Jobs that assemble the models: builds, refreshes and entry points taking
``(spark, source_dir)``."""
