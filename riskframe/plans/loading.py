"""Jobs that ingest, join, split and export tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import (
    CLIENT_ID,
    LABEL,
    LOAN_ID,
    union_tables,
    nullify_non_finite,
)
from riskframe.operators.joins import merge_tables
from riskframe.operators.splits import (
    SPLIT,
    SPLIT_NAMES,
    split_at_random,
    split_out_of_time,
)
from riskframe.runtime import generate_shared_path, spread
from riskframe.sources.csv_files import open_csv_sources
from riskframe.sources.csv_records import parse_application_records
from riskframe.sources.schemas import APPLICATION_FIELDS
from riskframe.sources.sinks import (
    load_saved_table,
    save_splits,
    save_table,
    separate_splits,
    save_and_reload_tables,
)
from riskframe.sources.tables import read_table, read_tables

# CSV reader options for each application file layout. Files with stray quotes need no extra options.
APPLICATION_LAYOUTS = {
    "continental": {
        "skip_lines": 2,
        "sep": ";",
        "decimal": ",",
        "date_format": "dd.MM.yyyy HH:mm:ss",
    },
    "headerless": {
        "header": False,
        "names": [*APPLICATION_FIELDS],
        "sep": "\t",
        "date_format": "MM/dd/yyyy HH:mm:ss",
    },
    "damaged": {},
}


def load_application_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw application lines; save valid records with typed fields and rejected records with a reason.

    Returns every record with its ``ok`` flag and typed fields.
    """
    lines = read_table(spark, data_dir, "application_csv")
    parse_result = parse_application_records(spread(lines, lines.count()))
    saved_result = parse_result.save(
        output_dir or generate_shared_path(spark, "intake")
    )
    return saved_result.records.select("line_id", "ok", *saved_result.fields)


def load_csv_layouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layouts: Mapping[str, Mapping[str, Any]] = APPLICATION_LAYOUTS,
) -> DataFrame:
    """Load application files with different layouts into one typed table, with ``layout`` as the first column.

    ``layouts`` maps each layout to its reader options and ``path``, which defaults to ``{layout}.csv`` in ``data_dir``.
    Writes ``applications`` and ``rejected_records`` (with source file and rejection reason) to the output directory.
    """
    sources = {
        name: {"path": f"{data_dir}/{name}.csv", **options}
        for name, options in layouts.items()
    }
    table = open_csv_sources(
        spark, sources, ", ".join(map(" ".join, APPLICATION_FIELDS.items())), "layout"
    )
    outputs = {"applications": table.rows, "rejected_records": table.malformed}
    return save_and_reload_tables(
        outputs, output_dir or generate_shared_path(spark, "intake")
    )["applications"]


def save_table_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled applications as CSV and return the reloaded table."""
    applications = read_table(spark, data_dir, "application_train")
    path = save_table(
        applications,
        f"{output_dir or generate_shared_path(spark, 'export')}/application_train",
    )
    return load_saved_table(spark, path, applications.schema)


def merge_left_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each payment to its loan's status and amounts, then to its client's application label and amounts."""
    payments, loans, applications = read_tables(
        spark,
        data_dir,
        ["installments_payments", "previous_application", "application_train"],
    ).values()
    amount_columns = ["amt_credit", "amt_annuity"]
    right_dfs = [
        loans.select(LOAN_ID, CLIENT_ID, "name_contract_status", *amount_columns),
        applications.select(CLIENT_ID, LABEL, *amount_columns),
    ]
    return nullify_non_finite(
        merge_tables(payments, right_dfs, keys=[[LOAN_ID, CLIENT_ID], CLIENT_ID])
    )


def merge_mapped_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join applications to the score log on differently named keys, keeping unscored applications."""
    applications = read_table(spark, data_dir, "application_train").select(
        CLIENT_ID, LABEL, "app_date"
    )
    score_log = read_table(spark, data_dir, "score_log").drop("y_true", "y_pred")
    return nullify_non_finite(
        merge_tables(applications, [score_log], keys=[(CLIENT_ID, "applicant_id")])
    )


def split_and_save(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a stratified 60/20/20 split of the labelled applications as feature and target CSV files.

    Returns each application's split assignment, read back from the target files.
    """
    split_dfs = separate_splits(
        split_at_random(read_table(spark, data_dir, "application_train"))
    )
    paths = save_splits(
        split_dfs, f"{output_dir or generate_shared_path(spark, 'splits')}/applications"
    )
    target_dfs = {
        name: load_saved_table(spark, path, split_dfs[-1].schema)
        for name, path in zip(SPLIT_NAMES, paths[len(SPLIT_NAMES) :], strict=True)
    }
    return union_tables(target_dfs, SPLIT).select(CLIENT_ID, LABEL, SPLIT)


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the unlabelled applications into sets of exactly 60, 20 and 20 percent."""
    return split_at_random(read_table(spark, data_dir, "application_test")).select(
        CLIENT_ID, SPLIT
    )


def split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the latest 20% of applications as an out-of-time test set and randomly split the rest."""
    applications = split_out_of_time(
        read_table(spark, data_dir, "application_train"), "app_date"
    )
    return applications.selectExpr(
        CLIENT_ID, "app_date", f"{SPLIT} = 'test' AS is_test", SPLIT
    )
