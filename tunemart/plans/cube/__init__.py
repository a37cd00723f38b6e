"""OLAP cube: measures at every level of the date, geography and artist dimensions."""
