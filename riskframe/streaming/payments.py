"""Per-loan payment features over a stream of payments."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.columns import LOAN_ID
from riskframe.functions.expressions import quoted
from riskframe.operators.features.aggregates import aggregate_sql, drop_null_keys
from riskframe.operators.features.recipes import INSTALMENTS
from riskframe.operators.features.rollups import summarize


def stream_payment_features(payments_df: DataFrame) -> DataFrame:
    """Compute each loan's ``payment_rows`` and the same ``inst_`` features as the batch roll-up.

    The state is one row of running totals per loan. Streaming does not support distinct counts, so
    values are deduplicated and then counted, which avoids collecting a loan's values in one place.
    """
    valid_df = drop_null_keys(payments_df, [LOAN_ID], "installments_payments")
    combined_df = prepared_df = INSTALMENTS.prepare(valid_df, [LOAN_ID]).selectExpr(
        "*", "true AS _is_payment"
    )
    feature_exprs = {"payment_rows": "count(_is_payment)"}
    for output, (function, name) in INSTALMENTS.choose(valid_df, [LOAN_ID]).items():
        if function == "nunique":
            # Adding zero normalizes -0.0 to 0.0, so they count as one value.
            distinct_df = _deduplicate_stream(
                prepared_df.selectExpr(
                    LOAN_ID, f"{quoted(name)} + 0D AS {quoted(output)}"
                )
            )
            combined_df = combined_df.unionByName(distinct_df, allowMissingColumns=True)
            function, name = "count", output
        feature_exprs[output] = aggregate_sql(function, name)
    return summarize(combined_df, [LOAN_ID], feature_exprs)


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate rows, first within each Arrow batch, since ``distinct`` alone would shuffle every row."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).distinct()
