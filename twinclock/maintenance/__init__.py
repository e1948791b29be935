"""Table maintenance: loading, validation, merging late-arriving ticks and backfilling."""
