"""Point-in-time aggregations that prevent future data from leaking into training rows.

Joining each cutoff to its client's records would be quadratic for large clients. Instead, records and cutoffs are
unioned into one timeline per client and reduced to one row per date before computing running aggregates. Long
timelines are range-partitioned, so the cost is linear and no client overloads a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from riskframe.functions.arguments import require_choice
from riskframe.functions.columns import (
    CLIENT_ID,
    LOAN_ID,
    project,
    require_columns,
    nullify_non_finite,
)
from riskframe.functions.expressions import (
    column,
    finite_or_null,
    finite_number,
    quoted,
    text,
)
from riskframe.operators.features.aggregates import drop_null_keys
from riskframe.operators.features.histories import CONTRACT_STATUS
from riskframe.operators.features.recipes import APPROVED
from riskframe.operators.features.rollups import summarize
from riskframe.operators.joins import skew_safe_join
from riskframe.operators.ordering import RANGE_PARTITION_ID, PartitionedOrdering
from riskframe.runtime import materialize

DATE = "_date"

# Event date columns for each history table. The first non-null value is used.
DATE_COLUMNS = {
    "previous_application": ("days_decision",),
    "bureau": ("days_credit",),
    "installments_payments": ("days_entry_payment", "days_instalment"),
}

# Null-safe SQL templates for merging two partial results of each aggregate.
_MERGE_SQL_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


class History(NamedTuple):
    """History records, their date columns, and each output's aggregate (sum, min or max) and SQL expression."""

    records: DataFrame
    date_columns: Sequence[str]
    measures: Mapping[str, tuple[str, str]]


def roll_up_before(
    cutoffs_df: DataFrame, key: str, cutoff: str, histories: Sequence[History]
) -> DataFrame:
    """Add to each row the aggregates of the records with the same key dated strictly before its ``cutoff``.

    Dates may be numeric or temporal. Records with a null key or date are ignored; an aggregate of no values is null.
    """
    require_columns(cutoffs_df, [key, cutoff], "The table of cut-offs")
    functions = {
        name: function
        for history in histories
        for name, (function, _) in history.measures.items()
    }
    event_dfs = [
        _with_event_date(history.records, key, history.date_columns).selectExpr(
            quoted(key),
            DATE,
            *(
                f"{sql} AS {quoted(name)}"
                for name, (_, sql) in history.measures.items()
            ),
        )
        for history in [
            History(cutoffs_df, [cutoff], {"_asked": ("max", "true")}),
            *histories,
        ]
    ]
    timeline_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs
    )
    as_of_df = _with_prior_aggregates(
        timeline_df, key, functions | {"_asked": "max"}
    ).where("_asked")
    as_of_df = as_of_df.selectExpr(
        quoted(key),
        DATE,
        *(f"{_earlier(name)} AS {quoted(name)}" for name in functions),
    )
    dated_cutoffs_df = nullify_non_finite(cutoffs_df, [cutoff]).withColumn(
        DATE, column(cutoff)
    )
    return skew_safe_join(
        dated_cutoffs_df, as_of_df, [key, DATE], unique_right=True
    ).drop(DATE)


def features_before(
    cutoffs_df: DataFrame,
    cutoff: str,
    tables: Mapping[str, DataFrame],
    date_columns: Mapping[str, Sequence[str]] = DATE_COLUMNS,
) -> DataFrame:
    """Add aggregates of each client's applications, bureau credits and payments prior to each cutoff.

    A payment is included only if both it and its loan application precede the cutoff, and is attributed to the
    client on that application. With no values, counts and sums are 0 and the other features are null.
    """
    table_date_columns = {**DATE_COLUMNS, **date_columns}
    join_keys = {
        "previous_application": [LOAN_ID, CLIENT_ID],
        "bureau": [CLIENT_ID],
        "installments_payments": [LOAN_ID],
    }
    for name, keys in join_keys.items():
        require_columns(tables[name], [*keys, *table_date_columns[name]], name)
    applications_df = _with_event_date(
        tables["previous_application"],
        CLIENT_ID,
        table_date_columns["previous_application"],
    )
    payments_df = _with_event_date(
        tables["installments_payments"],
        LOAN_ID,
        table_date_columns["installments_payments"],
    )
    application_exprs = {
        "prev_app_count": "1L",
        "prev_approval_rate": f"INT({CONTRACT_STATUS} <=> {text(APPROVED)})",
    }
    bureau_exprs = {
        "bureau_count": "1L",
        "bureau_amt_credit_sum_sum": finite_number("amt_credit_sum"),
    }
    histories = [
        History(
            applications_df,
            [DATE],
            {name: ("sum", sql) for name, sql in application_exprs.items()},
        ),
        History(
            tables["bureau"],
            table_date_columns["bureau"],
            {name: ("sum", sql) for name, sql in bureau_exprs.items()},
        ),
        _build_payment_history(payments_df, applications_df),
    ]
    sum_columns = (
        name
        for history in histories
        for name, (function, _) in history.measures.items()
        if function == "sum"
    )
    output_exprs = {
        name: f"coalesce({name}, 0)" for name in sum_columns if name != "_loans"
    } | {
        "prev_approval_rate": "try_divide(prev_approval_rate, prev_app_count)",
        "inst_days_late_mean_mean": "try_divide(inst_days_late_mean_mean, _loans)",
    }
    return project(
        roll_up_before(cutoffs_df, CLIENT_ID, cutoff, histories),
        output_exprs,
        drop=["_loans"],
    )


def _build_payment_history(
    payments_df: DataFrame, applications_df: DataFrame
) -> History:
    """Build one record per loan and day, storing the loan's mean days late as a delta so it can also be summed."""
    days_late = finite_or_null(
        f"{finite_number('days_entry_payment')} - {finite_number('days_instalment')}"
    )
    base_measures = {
        "payment_rows": ("sum", "1L"),
        "inst_amt_instalment_sum_sum": ("sum", finite_number("amt_instalment")),
        "inst_amt_payment_sum_sum": ("sum", finite_number("amt_payment")),
        "inst_days_late_max_max": ("max", days_late),
    }
    measures = base_measures | {
        "late": ("sum", days_late),
        "known": ("sum", f"INT({days_late} IS NOT NULL)"),
    }
    events_df = payments_df.selectExpr(
        LOAN_ID, DATE, *(f"{sql} AS {name}" for name, (_, sql) in measures.items())
    )
    daily_df = _with_prior_aggregates(
        events_df, LOAN_ID, {name: function for name, (function, _) in measures.items()}
    )
    loans_df = applications_df.selectExpr(LOAN_ID, CLIENT_ID, f"{DATE} AS decided")
    joined_df = skew_safe_join(
        daily_df, loans_df, [LOAN_ID], "inner", left_keys=events_df, unique_right=True
    )
    days_late, prior_count = (
        f"coalesce({_earlier(name)}, 0)" for name in ("late", "known")
    )
    mean_delta = f"try_divide({days_late} + late, {prior_count} + known) - {days_late} / greatest({prior_count}, 1)"
    mean_measures = {
        "inst_days_late_mean_mean": ("sum", mean_delta),
        "_loans": ("sum", f"INT(known > 0 AND {prior_count} = 0)"),
    }
    rollup_measures = {
        name: (function, name) for name, (function, _) in base_measures.items()
    }
    return History(
        project(joined_df, {DATE: f"greatest({DATE}, decided)"}),
        [DATE],
        rollup_measures | mean_measures,
    )


def _with_event_date(df: DataFrame, key: str, date_columns: Sequence[str]) -> DataFrame:
    require_columns(df, date_columns, "A history")
    date_expr = f"coalesce({', '.join(map(quoted, date_columns))})"
    return drop_null_keys(
        project(nullify_non_finite(df, date_columns), {DATE: date_expr}),
        [key, DATE],
        "A history",
    )


def _earlier(name: str) -> str:
    return quoted(f"{name}_earlier")


def _with_prior_aggregates(
    events_df: DataFrame, key: str, functions: Mapping[str, str]
) -> DataFrame:
    """Aggregate each column by key and date, and add its aggregate over all prior dates as ``{column}_earlier``."""
    for function in functions.values():
        require_choice(function, _MERGE_SQL_TEMPLATES, "running aggregate")
    aggregates = {
        name: f"{function}({quoted(name)})" for name, function in functions.items()
    }
    daily_df = materialize(summarize(events_df, [key, DATE], aggregates))
    ordering = PartitionedOrdering.sample(daily_df, [DATE], [key])
    partitioned_df = ordering.slice(daily_df)
    local_window, prefix_window = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (ordering.within_slice, ordering.across_slices)
    )
    running_df = partitioned_df.withColumns(
        {
            f"{name}_earlier": expr(sql).over(local_window)
            for name, sql in aggregates.items()
        }
    )
    if not ordering.boundaries:
        return running_df.drop(RANGE_PARTITION_ID)
    prefix_exprs = {
        f"{name}_carried": expr(sql).over(prefix_window)
        for name, sql in aggregates.items()
    }
    prefix_df = (
        ordering.summarize(partitioned_df, aggregates)
        .withColumns(prefix_exprs)
        .drop(*aggregates)
    )
    merge_exprs = {
        f"{name}_earlier": _MERGE_SQL_TEMPLATES[function].format(
            _earlier(name), quoted(f"{name}_carried")
        )
        for name, function in functions.items()
    }
    return project(
        ordering.attach(running_df, prefix_df),
        merge_exprs,
        drop=[RANGE_PARTITION_ID, *prefix_exprs],
    )
