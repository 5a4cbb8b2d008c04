"""The core medallion pipeline: bronze to silver to gold, run layer by layer or end to end."""
