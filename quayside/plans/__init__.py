"""Jobs: each reads a tables folder, runs its operators, writes its sinks and returns its result.

Every job takes ``(spark, tables_dir, out_dir=None)``; without ``out_dir`` its
outputs go to a fresh folder under the session's ``spark.checkpoint.dir``.
"""
