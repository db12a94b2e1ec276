"""Jobs that keep a warehouse up to date: the pipeline cycle, gold layer refresh and maintenance."""
