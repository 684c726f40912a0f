"""DataFrame -> DataFrame building blocks of the load and the reports."""
