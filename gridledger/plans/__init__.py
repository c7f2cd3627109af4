"""Jobs that read the raw tables from a folder and return a result DataFrame.

Every job function takes ``(spark, data_dir)`` plus optional parameters; parameters left
unset are derived from the data, as described in each docstring.
"""
