"""Reports that track individual loans across snapshots."""
