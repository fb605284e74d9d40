"""Training-data preparation on Spark: cleaning, de-duplication, mixing, packing, search and storage of text corpora.

Each module holds one operator with a general interface and a job ``(spark, tables_dir) -> DataFrame`` that applies it
to a whole table. Nothing outside this sub-package imports it.
"""
