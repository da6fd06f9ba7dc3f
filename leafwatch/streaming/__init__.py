"""Structured Streaming forms of the jobs.

All streams read the logs as file streams with declared schemas and process
each micro-batch with ``foreachBatch``:

* stateless outputs (readings, rejected polls, scan attempts, unassigned
  sightings) are appended with a key check against the rows already in the
  target partitions, so a redelivered row, a replayed micro-batch or a
  restart never doubles a row, and no watermark ever drops a late one;
* stateful outputs (round results, state changes, cycle counts, one row per
  scan attempt) keep their state as event logs partitioned by the run's start
  date and are recomputed, with the batch operators, for just the runs a
  micro-batch touched.  Results therefore equal the batch answer once all
  input has arrived, whatever the arrival order.
"""
