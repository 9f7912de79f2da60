"""Feature selection results."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.functions.arguments import rank_by_score
from riskframe.operators.examples import Examples
from riskframe.runtime import create_local_dataframe


@dataclass(frozen=True, eq=False)
class Ranking:
    """The ``examples`` restricted to the selected features, and the ``scores`` of all features in column order."""

    examples: Examples
    scores: Mapping[str, float | None]

    @classmethod
    def top(
        cls, examples: Examples, scores: Mapping[str, float | None], n_features: int
    ) -> Ranking:
        """Select the ``n_features`` highest-scoring features, in descending score order."""
        return cls(examples.with_features(rank_by_score(scores)[:n_features]), scores)

    @property
    def selected(self) -> list[str]:
        """Names of the selected features."""
        return list(self.examples.features)

    @property
    def removed(self) -> list[str]:
        """Names of the features that were not selected."""
        return [name for name in self.scores if name not in self.examples.features]

    @property
    def ranks(self) -> dict[str, int]:
        """Each feature's 1-based rank by descending score, with ties broken by column order."""
        return {
            name: rank for rank, name in enumerate(rank_by_score(self.scores), start=1)
        }

    def table(self, score_column: str = "score") -> DataFrame:
        """Return one row per ``feature`` with its score, ``feature_rank`` and a ``selected`` flag."""
        rows = [
            (name, self.scores[name], rank, name in self.selected)
            for name, rank in self.ranks.items()
        ]
        schema = (
            f"feature string, {score_column} double, feature_rank int, selected boolean"
        )
        return create_local_dataframe(self.examples.spark, rows, schema)


def resolve_feature_count(examples: Examples, n_features: int | None) -> int:
    """Return ``n_features`` capped at the number of available features, defaulting to half of them."""
    if n_features is not None and n_features < 1:
        raise ValueError(f"At least one feature must be selected, not {n_features}")
    return (
        len(examples.features) // 2
        if n_features is None
        else min(n_features, len(examples.features))
    )
