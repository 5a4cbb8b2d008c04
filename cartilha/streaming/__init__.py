"""Structured Streaming jobs.

Each job is a function that takes a streaming DataFrame and storage locations and returns a configured
``DataStreamWriter``. The caller picks the trigger: ``.start()`` to run continuously, or ``replay.run_available_now``
to process the available data and stop. A job's checkpoint is stored inside its target table, and every write is
idempotent, so a job can be stopped at any point and restarted without losing or duplicating data.

No job drops late data, so none has a watermark. A job that uses the municipality table reads the files that
the table had when the job started, so restart it after replacing that table.
"""
