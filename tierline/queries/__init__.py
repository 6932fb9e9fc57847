"""Entry points: each function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` (one Parquet file per table) and returns a DataFrame.

Jobs that publish tables write them under a lakehouse namespace of their own for
each input folder (see ``tierline.plans.layers.lakehouse_for_input``). Where the
result can be stated in SQL, a ``*_SQL`` constant beside the function gives it
over the same tables registered as views; the tests compare the two.
"""
