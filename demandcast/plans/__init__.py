"""End-to-end jobs.  Each reads the input tables of one data folder, writes what it stores to
a :class:`demandcast.sources.TableStore` and returns its result as a DataFrame."""
