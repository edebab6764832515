"""Small wide assessment tables built inside the tests.

All tenants, tests, user ids and scores in the tests are made up.
"""

from pyspark.sql import types as T


def wide_table(spark, attempts, n_cols=None, tenant="100001", test="T0"):
    """Rows ``(row_key, user, [score texts])``; scores fill D_01, D_02, ... in order."""
    width = n_cols or max(len(s) for _, _, s in attempts)
    cols = [f"D_{i:02d}" for i in range(1, width + 1)]
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in ["row_key", "TENANTID", "TESTID", "USERID", "ETLINSERTTIME", *cols]]
    )
    rows = []
    for key, user, scores in attempts:
        cells = [None if v is None else str(v) for v in scores] + [None] * (width - len(scores))
        rows.append((key, tenant, test, user, "2026-01-01 00:00:00.000", *cells))
    return spark.createDataFrame(rows, schema)


def rep(value, n):
    return [value] * n
