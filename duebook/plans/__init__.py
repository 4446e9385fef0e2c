"""All jobs and reports with their default parameters, as functions of ``(spark, data_dir)``.

``data_dir`` contains the input tables. Plans that write output use a new directory under
``spark.checkpoint.dir`` and read the result back, so they are safe to run on any data. To
maintain your own datamart or use other parameters, call the jobs and operators directly.
"""
