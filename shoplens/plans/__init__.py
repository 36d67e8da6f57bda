"""Jobs: read the stored inputs from a folder, run operators, write derived tables.

Each job takes ``(spark, data_dir)`` plus optional settings and returns the
rows it produced (read back from storage when the job writes a table).
"""
