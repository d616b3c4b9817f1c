"""lessonlog: Spark jobs for the behaviour logs of an online-course app.

The package cleans and parses tab-separated event logs, builds the day-partitioned
behaviour table, reports course engagement, places IP addresses in regions with a
bucketed range join, and keeps live order counts per day and province from the
event stream, committed together with the stream offsets.

Layout:

* ``functions``  Column expressions shared by every job (field splitting, strict
  number and IPv4 parsing, phone masking, day arithmetic).
* ``operators``  ``DataFrame -> DataFrame`` building blocks, usable in batch and,
  where stateless, in streaming.
* ``sources``    Readers and writers: tables, raw text logs, the message stream,
  and the committed serving store.
* ``plans``      Batch jobs of ``(spark, base_dir)`` that read the named tables and
  return the job's result.
* ``streaming``  Structured Streaming jobs over the message stream.
"""

__version__ = "0.1.0"
