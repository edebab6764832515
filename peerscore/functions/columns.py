"""Scalar column expressions used across the library.

Everything here returns a ``Column`` built from built-in functions, so it stays
inside whole-stage code generation and never ships rows to Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def byte_order(names: Iterable[str]) -> list[str]:
    """Sort names in the byte order of their UTF-8 encoding (``D_EC_10`` < ``D_EC_2``)."""
    return sorted(names, key=lambda s: s.encode("utf-8"))


def score_columns(columns: Iterable[str], prefix: str = "D_") -> list[str]:
    """Score columns: names starting with ``prefix`` (case-sensitive), in byte order.

    A plain ``startswith`` is used on purpose: in SQL ``LIKE 'D_%'`` the
    underscore is a wildcard.
    """
    return byte_order(c for c in columns if c.startswith(prefix))


def pad_id(col: Column, width: int = 9) -> Column:
    """Right-pad an id with ``*`` to ``width`` characters, never cutting longer ids."""
    return F.when(F.length(col) >= width, col).otherwise(F.rpad(col, width, "*"))


def parse_score(raw: Column) -> Column:
    """Score text as a double: trimmed, exponent and NaN allowed, null if unreadable."""
    return F.trim(raw).try_cast("double")


def salt_of(tenant: Column, buckets: int = 256) -> Column:
    """Three-digit storage salt of a tenant id.

    The integer value of the first six characters when they are all digits
    (fewer when the id is shorter), else 0, modulo ``buckets``, zero-padded.
    """
    head = F.substring(tenant, 1, 6)
    number = F.when(head.rlike("^[0-9]+$"), head.cast("int")).otherwise(F.lit(0))
    return F.lpad(F.pmod(number, F.lit(buckets)).cast("string"), 3, "0")


def percent_label(similarity: Column) -> Column:
    """Similarity as stored: the shortest round-trip decimal text plus ``%``."""
    return F.concat(similarity.cast("string"), F.lit("%"))


def parse_result_key(row_key: Column) -> dict[str, Column]:
    """Split a stored key ``salt_tenant_test_user_other`` into its fields.

    Tenant ids never contain ``_`` but test ids may, so the test is everything
    between the tenant and the last two fields. Keys with fewer than five
    fields get a null test.
    """
    parts = F.split(row_key, "_")
    n = F.size(parts)
    return {
        "fields": n,
        "salt": F.get(parts, 0),
        "tenant_id": F.get(parts, 1),
        "test_id": F.when(n >= 5, F.array_join(F.slice(parts, 3, n - 4), "_")),
        "user_id": F.when(n >= 2, F.get(parts, n - 2)),
        "other_user_id": F.when(n >= 2, F.get(parts, n - 1)),
    }
