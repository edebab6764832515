"""Column expressions shared by the jobs; all are built-in Spark functions."""

from peerscore.functions.columns import (
    pad_id,
    parse_result_key,
    parse_score,
    percent_label,
    salt_of,
    score_columns,
)

__all__ = [
    "pad_id",
    "parse_result_key",
    "parse_score",
    "percent_label",
    "salt_of",
    "score_columns",
]
