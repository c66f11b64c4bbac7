"""Storage backends for output data: the warehouse, the data lake, a database and scratch space."""
