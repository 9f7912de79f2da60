"""Incremental client-level roll-up of POS and cash loans from deliveries of monthly balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import CLIENT_ID, LOAN_ID, project, require_columns
from riskframe.functions.expressions import quoted
from riskframe.operators.features.aggregates import aggregate_sql, drop_null_keys
from riskframe.operators.features.histories import (
    COMPLETION_RATIO,
    CONTRACT_STATUS,
    IS_COMPLETED,
)
from riskframe.operators.features.recipes import POS
from riskframe.operators.features.rollups import across_loans, summarize
from riskframe.runtime import materialize
from riskframe.sources.upserts import UpsertTable

_LOAN_KEYS = [CLIENT_ID, LOAN_ID]

# Per-loan means are stored as a sum and a count. _MERGE_EXPRS merges stored aggregates with a new delivery's.
_PARTIAL_MEAN_EXPR = "struct(sum({0}) AS total, count({0}) AS count)"
_MERGE_EXPRS = {
    "mean": "struct(sum({0}.total) AS total, sum({0}.count) AS count)",
    "min": "min({0})",
    "max": "max({0})",
    "sum": "sum({0})",
    "size": "sum({0})",
}


class IncrementalPosFeatures:
    """Maintains partial aggregates per loan and the client-level ``pos_`` features derived from them.

    Each delivery reads its clients' stored loans once, scanning only the matching ``buckets``, and
    upserts only the affected loans and clients. Earlier deliveries are never reprocessed.
    The features always match a batch roll-up over all deliveries.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        buckets: int = 16,
        snapshot_every: int = 20,
    ):
        self.loans = UpsertTable(
            spark, f"{base_path}/loans", _LOAN_KEYS, snapshot_every, buckets
        )
        self.clients = UpsertTable(
            spark, f"{base_path}/clients", [CLIENT_ID], snapshot_every
        )

    def read(self) -> DataFrame:
        """Return one row per client with ``loan_count`` and the features."""
        return self.clients.read()

    def apply(self, delivery_df: DataFrame, name: str) -> bool:
        """Ingest a delivery, or return False if one with this name was already ingested.

        In both cases, first complete any delivery left partially applied by an interrupted call.
        """
        loan_commits = self.loans.upsert_names()
        client_commits = self.clients.upsert_names()
        for pending_name in loan_commits[len(client_commits) :]:
            affected_clients_df = self.loans.written_by(pending_name).select(CLIENT_ID)
            self.clients.upsert(
                _aggregate_client_features(self.loans.read(only=affected_clients_df)),
                pending_name,
            )
        if name in loan_commits:
            return False
        loans_df = materialize(self._loans_of_touched_clients(delivery_df))
        self.loans.upsert(loans_df.where("delivered").drop("delivered"), name)
        return self.clients.upsert(
            _aggregate_client_features(loans_df.drop("delivered")), name
        )

    def _loans_of_touched_clients(self, delivery_df: DataFrame) -> DataFrame:
        require_columns(delivery_df, [CONTRACT_STATUS], "The delivery")
        monthly_df = drop_null_keys(delivery_df, _LOAN_KEYS, "The delivery")
        partial_exprs = {"delivered": "count(1) > 0", "completed": IS_COMPLETED}
        merge_exprs = {name: f"bool_or({name})" for name in partial_exprs}
        for output, (function, name) in POS.choose(monthly_df, _LOAN_KEYS).items():
            is_mean = function == "mean"
            partial_exprs[output] = (
                _PARTIAL_MEAN_EXPR.format(quoted(name))
                if is_mean
                else aggregate_sql(function, name)
            )
            merge_exprs[output] = _MERGE_EXPRS[function].format(quoted(output))
        incoming_df = summarize(
            POS.prepare(monthly_df, _LOAN_KEYS), _LOAN_KEYS, partial_exprs
        )
        if not self.loans.upsert_names():
            return incoming_df
        existing_df = project(
            self.loans.read(only=monthly_df.select(CLIENT_ID)), {"delivered": "false"}
        )
        return summarize(existing_df.unionByName(incoming_df), _LOAN_KEYS, merge_exprs)


def _aggregate_client_features(loans_df: DataFrame) -> DataFrame:
    features = loans_df.drop(*_LOAN_KEYS, "completed").columns
    mean_exprs = {
        name: f"try_divide({quoted(name)}.total, {quoted(name)}.count)"
        for name in features
        if name.endswith("_mean")
    }
    client_exprs = {
        "loan_count": "count(1)",
        **across_loans(features),
        "pos_completion_ratio": COMPLETION_RATIO,
    }
    return summarize(project(loans_df, mean_exprs), [CLIENT_ID], client_exprs)
