"""Strict validation of raw CSV records.

Spark's CSV reader silently repairs stray quotes and does not report why it dropped a record. Ingestion
needs a validation status and reason per record, so records are parsed with built-in expressions instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riskframe.functions.columns import LABEL, keep, project
from riskframe.functions.expressions import finite_or_null, quoted, text
from riskframe.runtime import materialize
from riskframe.sources.csv_files import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    nullify_missing_markers,
)
from riskframe.sources.schemas import APPLICATION_FIELDS
from riskframe.sources.sinks import save_and_reload_tables

# Matches one field and its comma, anchored to the previous match. Possessive quantifiers keep matching time linear.
_NEXT_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}
_NUMERIC_TYPES = ("int", "bigint", "double")


@dataclass(frozen=True)
class ParsedRecords:
    """Validated records: ``line_id, file_name, labelled, ok, reason, rejected_line`` and the parsed fields."""

    records: DataFrame
    fields: tuple[str, ...]

    @property
    def train(self) -> DataFrame:
        """The valid labeled applications."""
        return keep(self.records.where("ok AND labelled"), self.fields)

    @property
    def test(self) -> DataFrame:
        """The valid unlabeled applications."""
        return keep(self.records.where("ok AND NOT labelled"), self.fields).drop(LABEL)

    @property
    def rejected(self) -> DataFrame:
        """The malformed lines, each with its source file and rejection reason."""
        return self.records.where("NOT ok").select(
            "line_id", "file_name", "reason", "rejected_line"
        )

    def save(self, output_dir: str) -> ParsedRecords:
        """Write the train, test and rejected tables to ``output_dir`` as Parquet, parsing the lines only once."""
        parsed = replace(self, records=materialize(self.records))
        tables = {
            "application_train": parsed.train,
            "application_test": parsed.test,
            "rejected_lines": parsed.rejected,
        }
        save_and_reload_tables(tables, output_dir)
        return parsed


def parse_application_records(
    lines: DataFrame, fields: Mapping[str, str] = APPLICATION_FIELDS
) -> ParsedRecords:
    """Parse rows of ``line_id, file_name, raw_line`` and validate them against the declared fields.

    Empty lines and headers are skipped. Missing trailing fields, missing-value markers and
    unparseable dates become null. A record is rejected if it has too many fields, an unclosed or
    misplaced quote, or an unparseable number.
    """
    header_prefix = text(next(iter(fields)).upper())
    split_df = project(
        lines.where(f"raw_line <> '' AND NOT startswith(raw_line, {header_prefix})"),
        {
            "labelled": "NOT endswith(file_name, 'application_test.csv')",
            "_parts": f"regexp_extract_all(raw_line || ',', {text(_NEXT_FIELD_PATTERN)}, 1)",
        },
    )
    # Insert a null label into unlabeled records so that field positions match across all records.
    cleaned_sql = f"transform(transform(_parts, part -> {_unquote('part')}), part -> {nullify_missing_markers('part')})"
    aligned_sql = f"IF(labelled, _texts, array_insert(_texts, {list(fields).index(LABEL) + 1}, STRING(NULL)))"
    cleaned_df = project(
        project(split_df, {"_texts": cleaned_sql}), {"_texts": aligned_sql}
    )
    raw_exprs = {name: f"get(_texts, {index})" for index, name in enumerate(fields)}
    typed_df = project(
        cleaned_df,
        {name: _cast_field(raw_exprs[name], dtype) for name, dtype in fields.items()},
    )

    invalid_number_clauses = " ".join(
        f"WHEN {raw_exprs[name]} IS NOT NULL AND {quoted(name)} IS NULL THEN {text(f'unreadable number in {name}')}"
        for name, dtype in fields.items()
        if dtype in _NUMERIC_TYPES
    )
    reason_sql = f"""CASE
        WHEN array_join(_parts, ',') <> raw_line THEN 'unclosed or misplaced quote'
        WHEN size(_parts) > {len(fields)} - INT(NOT labelled) THEN 'too many fields'
        {invalid_number_clauses} END"""
    records = project(typed_df, {"reason": reason_sql}).selectExpr(
        "line_id",
        "file_name",
        "labelled",
        "reason IS NULL AS ok",
        "reason",
        "IF(reason IS NULL, NULL, raw_line) AS rejected_line",
        *(
            f"IF(reason IS NULL, {quoted(name)}, NULL) AS {quoted(name)}"
            for name in fields
        ),
    )
    return ParsedRecords(records, tuple(fields))


def _unquote(field: str) -> str:
    content_sql = f"substr({field}, 2, length({field}) - 2)"
    return (
        f"""IF(startswith({field}, '"'), replace({content_sql}, '""', '"'), {field})"""
    )


def _cast_field(field: str, dtype: str) -> str:
    if dtype == "string":
        return field
    cast_sql = f"try_cast({field} AS {dtype})"
    value_sql = finite_or_null(cast_sql) if dtype == "double" else cast_sql
    return f"IF({field} RLIKE {text(_TYPE_PATTERNS[dtype])}, {value_sql}, NULL)"
