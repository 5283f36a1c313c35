"""Jobs that write: the batch load, incremental variants, sinks and run state."""
