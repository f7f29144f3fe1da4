"""probeflow: footfall analytics over Wi-Fi probe sightings on Apache Spark.

Sensors report the devices they hear, one line per *probe*.  From tables or
streams of probes the package computes, per sensor, daily and hourly traffic,
dwell time, footfall and in-store visitors, and new versus returning devices;
it keeps a device history, an optional Bloom-filter sketch of that history, and
report tables that are safe to update on replay.

Layout:

* ``functions`` -- column expressions (time arithmetic, line fields, sketch bits)
* ``sources``   -- readers with explicit schemas, batch and streaming
* ``operators`` -- DataFrame -> DataFrame transformations
* ``sinks``     -- versioned table publication, partition replacement, JDBC
* ``plans``     -- end-to-end jobs over a folder of tables
* ``streaming`` -- Structured Streaming jobs sharing the batch operators
"""

__version__ = "0.1.0"
