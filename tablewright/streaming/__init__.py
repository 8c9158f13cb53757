"""Structured Streaming jobs.

Each job reads a landing folder of Parquet files as a stream, applies the
stateless part of its work per micro-batch and appends the result to a
checkpointed Parquet sink.  The file sink commits each micro-batch exactly
once under its batch id, so a stop and restart from the checkpoint neither
loses nor repeats rows, and a replayed micro-batch rewrites the same output.
While the stream runs, each committed micro-batch is merged into the stored table, in any
order (by the same operators the batch jobs use), so rows may arrive in any micro-batch
size, out of order, twice, or weeks late: nothing is dropped for lateness and
no watermark is needed.  Python ``foreachBatch`` is not used: it needs a
callback server in the driver."""
