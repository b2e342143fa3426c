"""Standard reports. Each takes a Spark session and a warehouse folder and returns one DataFrame.

Reports run the plans, jobs and models on the loaded Parquet tables with commonly used parameters, and return
monetary values as doubles. Reports that publish output write to a new subfolder of ``spark.checkpoint.dir``; call
the job directly to choose the output path. ``sql/`` holds independent reference implementations for the tests.
"""
