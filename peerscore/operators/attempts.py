"""From raw assessment rows to typed attempts.

An *attempt* is one source row: one person taking one test once. Its score
vector is the list of populated score cells in byte order of column name;
dimension names are dropped, so vectors of one cohort align by position only.

All parsing is row-local (no shuffle): the wide path unrolls one expression per
score column so the whole step runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscore.config import DEFAULT, SimilarityConfig
from peerscore.functions.columns import pad_id, parse_score, score_columns

REASON_NO_TENANT = "no_tenant"
REASON_NO_USER = "no_user"
REASON_BAD_SCORE = "bad_score"


def _identity(df: DataFrame, cfg: SimilarityConfig) -> list[Column]:
    return [
        F.col(cfg.key_col).alias("source_key"),
        F.col(cfg.tenant_col).alias("tenant_id"),
        F.coalesce(F.col(cfg.test_col), F.lit("null")).alias("test_id"),
        pad_id(F.col(cfg.user_col), cfg.id_width).alias("user_id"),
    ]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _identity_sql(cfg: SimilarityConfig) -> list[str]:
    user = _q(cfg.user_col)
    return [
        f"{_q(cfg.key_col)} AS source_key",
        f"{_q(cfg.tenant_col)} AS tenant_id",
        f"coalesce({_q(cfg.test_col)}, 'null') AS test_id",
        f"CASE WHEN length({user}) >= {cfg.id_width} THEN {user} ELSE rpad({user}, {cfg.id_width}, '*') END AS user_id",
        f"{_q(cfg.tenant_col)} AS _tenant",
        f"{user} AS _user",
    ]


def parse_wide(df: DataFrame, cfg: SimilarityConfig = DEFAULT, *, named: bool = False, layout: bool = False) -> DataFrame:
    """Parse every row of a wide assessment table, keeping the reject reason.

    Output columns: the attempt columns, plus ``reason`` (null for a good row),
    ``bad_column`` and ``bad_value`` (the first offending score cell).
    Score rules: a null cell is absent; empty cells after the last non-empty
    cell are ignored; any other cell whose trimmed text does not read as a
    double (exponent and NaN allowed) rejects the row.

    With ``named``, ``dims`` holds the dimension of each score: the place of its column
    among :func:`~peerscore.functions.columns.score_columns`. With ``layout``, a column of
    that name lists the score columns that hold a cell, ascending. It is made from the
    staged cells: beside them, Spark's optimizer would rewrite it for every subset of them.

    Each cell is parsed once in a first projection; every later expression is
    a flat n-ary function (``array``, ``least``, ``greatest``) over those
    columns, so the step is row-local, code-generated, and plans quickly even
    for hundreds of score columns. The projections are given as SQL text so
    that a wide table costs one call to the session, not one per column.
    """
    cols = score_columns(df.columns, cfg.dim_prefix)
    kept = [*(["layout"] if layout else []), *(["dims"] if named else [])]
    if not cols:
        types = {"scores": "double", "layout": "string", "dims": "smallint"}
        empty = [f"CAST(array() AS array<{types[c]}>) AS {c}" for c in ["scores", *kept]]
        staged = df.selectExpr(*_identity_sql(cfg), *empty)
        none = F.lit(None).cast("string")
        return _finish(staged, cfg, F.lit(None).cast("int"), none, none, kept)
    n = len(cols)
    staged = df.selectExpr(
        *_identity_sql(cfg),
        *[f"{_q(c)} AS _r{i}" for i, c in enumerate(cols)],
        *[f"CASE WHEN {_q(c)} != '' THEN try_cast(trim({_q(c)}) AS double) END AS _v{i}" for i, c in enumerate(cols)],
    )

    def nary(fn: str, parts: list[str]) -> str:
        return f"{fn}({', '.join(parts)})" if len(parts) > 1 else parts[0]

    first_bad = nary("least", [f"CASE WHEN _r{i} != '' AND _v{i} IS NULL THEN {i + 1} END" for i in range(n)])
    last_filled = nary("greatest", [f"CASE WHEN _r{i} != '' THEN {i + 1} END" for i in range(n)])
    first_empty = nary("least", [f"CASE WHEN _r{i} = '' THEN {i + 1} END" for i in range(n)])
    bad = f"least({first_bad}, CASE WHEN {first_empty} < {last_filled} THEN {first_empty} END)"
    texts = ["'" + c.replace("'", "\\'") + "'" for c in cols]
    names = f"array({', '.join(texts)})"
    filled = ", ".join(f"CASE WHEN _r{i} IS NOT NULL THEN {c} END" for i, c in enumerate(texts))
    raws = f"array({', '.join(f'_r{i}' for i in range(n))})"
    dims = f"array_compact(array({', '.join(f'CASE WHEN _v{i} IS NOT NULL THEN {i}S END' for i in range(n))})) AS dims"
    # The offending cell is looked up only for rejected rows, so good rows
    # never build the arrays of names and raw texts.
    checked = staged.selectExpr(
        "source_key",
        "tenant_id",
        "test_id",
        "user_id",
        "_tenant",
        "_user",
        f"array_compact(array({', '.join(f'_v{i}' for i in range(n))})) AS scores",
        *([f"array_compact(array({filled})) AS layout"] if layout else []),
        *([dims] if named else []),
        f"{bad} AS _bad_idx",
        f"CASE WHEN ({bad}) IS NOT NULL THEN element_at({names}, {bad}) END AS _bad_column",
        f"CASE WHEN ({bad}) IS NOT NULL THEN element_at({raws}, {bad}) END AS _bad_value",
    )
    return _finish(checked, cfg, F.col("_bad_idx"), F.col("_bad_column"), F.col("_bad_value"), kept)


def _parse_raw_list(staged: DataFrame, raw_list) -> DataFrame:
    vals = F.transform(raw_list, lambda x: F.when(x != "", parse_score(x)))
    return staged.select("*", F.array_compact(vals).alias("scores"))


def _finish(
    parsed: DataFrame, cfg: SimilarityConfig, bad_idx: Column, bad_column: Column, bad_value: Column, kept: Sequence[str] = ()
) -> DataFrame:
    n_dims = F.size("scores")
    total = F.aggregate("scores", F.lit(0.0), lambda s, x: s + x)
    top = F.array_max(F.filter("scores", lambda x: ~F.isnan(x)))
    reason = (
        F.when(F.col("_tenant").isNull(), F.lit(REASON_NO_TENANT))
        .when(F.col("_user").isNull(), F.lit(REASON_NO_USER))
        .when(bad_idx.isNotNull(), F.lit(REASON_BAD_SCORE))
    )
    return parsed.select(
        "source_key",
        "tenant_id",
        "test_id",
        "user_id",
        "scores",
        n_dims.cast("int").alias("n_dims"),
        F.when(n_dims > 0, total / n_dims).alias("mean_score"),
        F.coalesce(top > F.lit(cfg.scale_cutoff), F.lit(False)).alias("over_scale"),
        reason.alias("reason"),
        F.when(reason == REASON_BAD_SCORE, bad_column).alias("bad_column"),
        F.when(reason == REASON_BAD_SCORE, bad_value).alias("bad_value"),
        *kept,
    )


def parse_score_lists(df: DataFrame, cfg: SimilarityConfig = DEFAULT, scores_col: str = "scores") -> DataFrame:
    """Parse rows whose raw score texts are already an ordered ``array<string>``.

    Same rules and output as :func:`parse_wide`; used for attempts assembled
    from the long cell export, where absent cells are simply not in the list.
    """
    staged = df.select(
        *_identity(df, cfg),
        F.col(cfg.tenant_col).alias("_tenant"),
        F.col(cfg.user_col).alias("_user"),
        F.coalesce(F.col(scores_col), F.array().cast("array<string>")).alias("_raw"),
    )
    parsed = _parse_raw_list(staged, F.col("_raw"))
    full = F.col("_raw")
    first_bad = F.array_position(F.transform(full, lambda r: (r != "") & parse_score(r).isNull()), True)
    filled = F.transform(full, lambda r: r != "")
    last_filled = F.size(full) - F.array_position(F.reverse(filled), True) + 1
    first_empty = F.array_position(full, "")
    late_empty = F.when((first_empty > 0) & (F.array_position(filled, True) > 0) & (first_empty < last_filled), first_empty)
    bad_idx = F.least(F.when(first_bad > 0, first_bad), late_empty).cast("int")
    return _finish(parsed, cfg, bad_idx, F.lit(None).cast("string"), F.element_at(full, bad_idx))


def good_attempts(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed table that became attempts, with their ``dims`` if they were parsed with names."""
    return parsed.where(F.col("reason").isNull()).drop("reason", "bad_column", "bad_value")


def attempts(df: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Typed attempts of a wide assessment table; rejected rows are left out."""
    return good_attempts(parse_wide(df, cfg))


def filter_valid_tenant(df: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Rows that have a tenant; empty or odd tenant text is kept."""
    return df.where(F.col(cfg.tenant_col).isNotNull()).select(
        cfg.key_col, cfg.tenant_col, cfg.test_col, cfg.user_col
    )


def project_identity(df: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Tenant, test (``'null'`` when missing) and padded user of rows with tenant and user."""
    return df.where(F.col(cfg.tenant_col).isNotNull() & F.col(cfg.user_col).isNotNull()).select(
        *_identity(df, cfg)
    )


def reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per reason."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
