"""End-to-end jobs.  Each takes a Spark session and the folder holding the
stored tables (``<name>.parquet``) and returns the job's result DataFrame;
jobs that publish tables write them under the session's shared work folder
and return what they wrote."""
