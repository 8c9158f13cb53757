"""Column expressions shared by the jobs.  All are built from Spark's own
functions, so they run inside whole-stage code generation; the one exception
(Unicode folding) is an Arrow-batched pandas UDF applied to distinct values."""
