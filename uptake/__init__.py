"""uptake: how coding agents spread across industries, computed with Spark.

sources   readers with declared schemas, validated intake, writers
functions column expressions (sector codes, time, text, sampling, quantiles)
operators DataFrame -> DataFrame steps (adoption, reports, detection, evaluation)
plans     jobs of (spark, tables_dir) that compose the steps
streaming Structured Streaming jobs over arriving files
"""
