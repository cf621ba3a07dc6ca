"""The analyses.  Each module pairs pure DataFrame transforms with ``*_job``
functions that read a data folder (``<dir>/<table>.parquet``) and run them."""
