"""The similarity job: from raw assessments to stored result rows.

Order of steps (each a lazy DataFrame transformation, one plan in the end):
parse and validate rows -> cohort facts -> eligible attempts -> gap test and
distance of all pairs, in blocks of attempts -> similarity threshold -> retake
choice -> mirrored, salted result rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from peerscore.config import DEFAULT, SimilarityConfig
from peerscore.operators import attempts as att
from peerscore.operators import closeness, cohorts, pairs, results
from peerscore.session import cut_lineage
from peerscore.sources.tables import spread


@dataclass
class SimilarityRun:
    """The intermediate tables of one run, all lazy."""

    parsed: DataFrame
    attempts: DataFrame
    qualified: DataFrame
    matches: DataFrame
    results: DataFrame
    observation: Observation | None = None

    @property
    def rejection_counts(self) -> dict[str, int]:
        """Rows set aside per reason, observed while the parsed rows were written."""
        return dict(self.observation.get) if self.observation is not None else {}

    @property
    def rejected(self) -> DataFrame:
        """Rows that could not become attempts, with their reason."""
        return self.parsed.where(F.col("reason").isNotNull()).select(
            F.col("source_key").alias("row_key"), "reason", "bad_column", "bad_value"
        )


def run_on_parsed(
    parsed: DataFrame, cfg: SimilarityConfig = DEFAULT, observation: Observation | None = None
) -> SimilarityRun:
    """Run the job on rows already parsed by :mod:`peerscore.operators.attempts`."""
    good = att.good_attempts(parsed)
    qualified = cohorts.qualify(good, cfg)
    matches = closeness.similar_pairs(qualified, cfg)
    resolved = pairs.resolved_matches(matches)
    return SimilarityRun(parsed, good, qualified, matches, results.format_results(resolved, cfg), observation)


def results_of_attempts(attempts: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Result rows of the job for attempts that are already parsed and valid."""
    matches = closeness.similar_pairs(cohorts.qualify(attempts, cfg), cfg)
    return results.format_results(pairs.resolved_matches(matches), cfg)


def observe_rejections(parsed: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach counters of rejected rows per reason, filled by the next action."""
    obs = Observation("rejections")
    reason = F.col("reason")
    counted = parsed.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reason == att.REASON_NO_TENANT).alias(att.REASON_NO_TENANT),
        F.count_if(reason == att.REASON_NO_USER).alias(att.REASON_NO_USER),
        F.count_if(reason == att.REASON_BAD_SCORE).alias(att.REASON_BAD_SCORE),
    )
    return counted, obs


def run(assessments: DataFrame, cfg: SimilarityConfig = DEFAULT, materialize: bool = True) -> SimilarityRun:
    """Run the job on a wide assessment table (score columns found by prefix).

    With ``materialize`` the parsed rows are written once to the shared
    checkpoint folder: the cohort facts, the attempts and the quarantine of
    rejected rows all read that compact copy instead of parsing the wide
    source again, and a lost executor never re-reads the source.
    """
    parsed = att.parse_wide(spread(assessments), cfg)
    obs = None
    if materialize:
        parsed, obs = observe_rejections(parsed)
        parsed = cut_lineage(parsed, "parsed")
    return run_on_parsed(parsed, cfg, obs)


def find_similar(assessments: DataFrame, cfg: SimilarityConfig = DEFAULT) -> DataFrame:
    """Result rows of the similarity job over a wide assessment table."""
    return run(assessments, cfg).results
