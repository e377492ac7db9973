"""skytally: aircraft-state telemetry on Spark.

Landed JSON snapshots of aircraft states are archived, validated, decoded,
reduced to per-country measures per 30-minute window and upserted into a KPI
history, as a batch or as a stream; reports, searches and checks run over that
history and over the archive of decoded vectors.

Packages:

* ``sources``   - reading tables, landing folders and CSV exports;
* ``functions`` - column expressions: stamps, windows, payload parsing, text;
* ``operators`` - DataFrame-to-DataFrame steps;
* ``plans``     - end-to-end jobs and sinks over a folder of tables;
* ``streaming`` - the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
