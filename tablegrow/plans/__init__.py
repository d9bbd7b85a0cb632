"""Ready-made jobs over a folder of Parquet tables, one function per job.

Each job takes a SparkSession and the folder (or, for jobs that append, the
table location) and returns a DataFrame.  Modules group the jobs by the table
they serve: ``basics`` (one operator at a time over the order, customer, part,
lineitem and embeddings tables), ``contracts`` (the card contract table),
``dictionary`` (the column dictionary), ``requests`` (the amplification request
queue) and ``growth`` (jobs that append to the table they read).
"""
