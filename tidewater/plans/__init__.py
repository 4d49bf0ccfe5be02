"""End-to-end jobs.  Each is a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
Modules group the jobs by input: ``sensors`` (typed readings), ``feed`` (raw
reading messages), ``stores`` (latest-value sinks), ``clicks`` (show / click
log), ``behavior`` (behaviour log) and ``text`` (landed text lines).  Each
module also holds, beside its jobs, reference SQL for an embedded SQL engine
that states what a job returns; the tests compare the two.
"""
