"""Default labels and delinquency analytics for monthly loan snapshots, on Spark."""

__version__ = "0.1.0"
