"""Build, load, audit, sample and update the warehouse."""
