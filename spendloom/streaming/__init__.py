"""Streaming jobs that incrementally update tables as files arrive.

Each job takes `(spark, data_dir, out_dir)`, processes the available files and returns its output
table. Rerunning with the same `out_dir` resumes from the checkpoint. With an `interval` such as
`1 minute`, the job runs until stopped. The `start_*` functions accept a stream from any source.

No stream uses a watermark, because late data is always accepted. State is one small row per key.
"""
