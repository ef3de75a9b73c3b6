"""Writers: tab-separated counts, dated and per-dimension log outputs, snapshots, topics."""
