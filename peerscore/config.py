"""Parameters of the similarity job and their defaults."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class SimilarityConfig:
    """All thresholds and layout settings of the similarity job.

    Scoring rules:
      * ``min_dims``: a cohort is dropped when any attempt has fewer scores.
      * ``scale_cutoff``: a cohort is on the hundred-point scale when any score
        exceeds it; the mean floor is then ``min_mean_percent``, else
        ``min_mean_ten``.
      * ``max_gap``: largest allowed absolute score difference per dimension.
      * ``decay`` and ``min_similarity``: similarity is
        ``1 / (1 + decay * distance) * 100`` and must be strictly greater.

    Layout:
      * ``dim_prefix``: score columns are discovered by this case-sensitive prefix.
      * ``id_width``: user ids are right-padded with ``*`` to this width.
      * ``salt_buckets``: number of storage salts.

    Execution (never change results):
      * ``block_dims``: leading dimensions used for the exact grid blocking of
        the pair join.
      * ``tile_rows``: attempts of a grid cell above which it is split into tiles,
        so that its quadratic work spreads over many tasks.
      * ``block_rows``: attempts of a cohort that are compared in bulk with as many others
        in one group; larger cohorts are dealt over several blocks.
    """

    min_dims: int = 10
    scale_cutoff: float = 10.0
    min_mean_ten: float = 7.0
    min_mean_percent: float = 70.0
    max_gap: float = 2.0
    decay: float = 0.02
    min_similarity: float = 80.0
    dim_prefix: str = "D_"
    id_width: int = 9
    salt_buckets: int = 256
    block_dims: int = 2
    tile_rows: int = 2048
    block_rows: int = 16384

    tenant_col: str = "TENANTID"
    test_col: str = "TESTID"
    user_col: str = "USERID"
    time_col: str = "ETLINSERTTIME"
    key_col: str = "row_key"

    def with_(self, **changes) -> "SimilarityConfig":
        """Return a copy with some fields changed."""
        return replace(self, **changes)


DEFAULT = SimilarityConfig()

COHORT = ["tenant_id", "test_id"]
