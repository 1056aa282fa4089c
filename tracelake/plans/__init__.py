"""Multi-step jobs that write to the data lake: loads, merges and REST API harvests."""
