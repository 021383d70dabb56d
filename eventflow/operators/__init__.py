"""DataFrame operators: dedupe, tumbling-window aggregates, latest-by-key,
trigger-schedule watermarks, sequence gaps and checked broadcasts.  Each
takes and returns DataFrames and works on batch and (where noted) streaming
input."""
