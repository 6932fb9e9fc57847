"""Vector operator: inner products of array columns, computed with higher-order functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dot_product(a: str, b: str) -> F.Column:
    """sum(a[i] * b[i]) in double; NULL for a NULL array, unequal lengths or a NULL element,
    NaN when an element is NaN, 0 for two empty arrays."""
    va, vb = F.col(a), F.col(b)
    products = F.zip_with(va, vb, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(products, F.lit(0.0), lambda acc, p: acc + p)
    has_null = F.exists(products, lambda p: p.isNull())
    return F.when(va.isNull() | vb.isNull() | (F.size(va) != F.size(vb)) | has_null, F.lit(None)).otherwise(total)


def dot_product_alerts(df: DataFrame, a: str, b: str, threshold: float = 10.0) -> DataFrame:
    """Add ``dot`` and ``alert`` (dot present, not NaN and strictly above ``threshold``)."""
    out = df.withColumn("dot", dot_product(a, b).cast("double"))
    alert = F.coalesce(F.col("dot").isNotNull() & ~F.isnan("dot") & (F.col("dot") > F.lit(threshold)), F.lit(False))
    return out.withColumn("alert", alert)
