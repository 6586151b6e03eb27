"""Jobs, grouped by domain. Each is a function that returns its main result as a DataFrame.

* A *query* takes `(spark, input_dir)` and writes nothing.
* A *batch job* takes `(spark, input_dir, output_dir)` and publishes its tables and a report.
* A *live job* also takes a `schedule`, reads its input as a stream and resumes on restart.
* A *replay* feeds a stored log through a live job and returns the final result. Its `options`
  are that job's parameters, plus `min_deliveries`.

Without an `output_dir`, a job writes to a new directory under `spark.checkpoint.dir`.
"""
