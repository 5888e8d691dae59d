"""End-to-end jobs, one module per business domain. Each public job takes
(spark, data_dir) and returns a DataFrame; jobs that publish a table write it
under the session's output folder and return what they wrote."""
