"""Reports on cases, hospitals, vaccination and mobility.

Functions that take DataFrames expect one row per key, as in the bronze and silver tables. Functions
that take ``(spark, data_dir)`` apply those transformations to the current rows of an archive.
"""
