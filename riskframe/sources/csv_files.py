"""Read CSV files into typed DataFrames, matching columns by header and reporting every malformed record."""

from __future__ import annotations

import csv
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_csv,
    inline,
    lit,
    split,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType, StructType

from riskframe.functions.columns import deduplicate_names
from riskframe.functions.expressions import aliased_columns, quoted, text
from riskframe.operators.vocabulary import stack_categories
from riskframe.runtime import map_concurrently, materialize
from riskframe.sources.csv_layout import MISSING_MARKERS, CsvLayout
from riskframe.sources.csv_lines import cut_records, first_line, read_lines

# An explicit schema, or a function that maps a column name to its data type (or to None to infer it).
Schema = StructType | str | Callable[[str], str | None] | None

# RFC 4180: a quote inside a quoted field is doubled; backslashes and spaces are literal characters.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_TIME_TYPES = ("date", "timestamp", "timestamp_ntz")
_RECORD_COUNT_EXPRS = {
    "sound": "count_if(reason IS NULL)",
    "malformed": "count(reason)",
}

INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def nullify_missing_markers(
    field: str, markers: Sequence[str] = MISSING_MARKERS
) -> str:
    """Return a SQL expression that replaces missing-value markers in a string field with null."""
    return (
        f"IF({field} IN ({', '.join(map(text, markers))}), NULL, {field})"
        if markers
        else field
    )


@dataclass(frozen=True)
class CsvTable:
    """Parsed CSV records, each with its source ``file``, typed ``row`` and, if malformed, an error ``reason``."""

    records: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The valid records as typed columns."""
        return self.records.where("reason IS NULL").select("row.*")

    @property
    def malformed(self) -> DataFrame:
        """The malformed records, with their source ``file``, error ``reason`` and raw ``record`` text."""
        return self.records.where("reason IS NOT NULL").select(
            "file", "reason", "record"
        )

    def count(self) -> tuple[int, int]:
        """Return the valid and malformed record counts."""
        return tuple(self.records.select(*aliased_columns(_RECORD_COUNT_EXPRS)).first())

    def counted_by(self, observation: Observation) -> CsvTable:
        """Return a copy whose first action reports ``sound`` (valid) and ``malformed`` counts to ``observation``."""
        return CsvTable(
            self.records.observe(observation, *aliased_columns(_RECORD_COUNT_EXPRS))
        )


def open_csv(
    spark: SparkSession, path: str, schema: Schema = None, **options: object
) -> CsvTable:
    """Read a CSV file or a directory of part files with ``CsvLayout`` options. The path must end in ``.csv``.

    Schema columns are matched to the header or the supplied names, ignoring order and case; a missing column raises
    ``ValueError``. Without either, columns are matched by position, and default to ``c0``, ``c1`` and so on if not
    declared. Type inference costs an extra scan and yields bigint, double or string. Large files are split across
    tasks, even if they contain multiline fields.

    A record is malformed if it has an unclosed quote, text after a closing quote, the wrong number of fields, an
    unparseable number, or a date that does not match an explicit format; other unparseable dates become null. An
    unclosed quote invalidates only its own line, and subsequent lines are parsed as records.
    """
    if not path.rstrip("/").lower().endswith(".csv"):
        raise ValueError(f"Only .csv files can be read: {path}")
    layout = CsvLayout.of(**options)
    lines = read_lines(spark, path, layout)
    first_line_text = first_line(lines, layout)
    if layout.header and not first_line_text:
        raise ValueError(f"{path} has no header")
    names = _resolve_column_names(first_line_text, layout, schema)
    field_by_name = {name.lower(): f"f{index}" for index, name in enumerate(names)}
    declared_types = _resolve_declared_types(schema, names)
    if missing := [
        name for name in declared_types if name.lower() not in field_by_name
    ]:
        raise ValueError(f"{path} lacks the columns {missing}")

    fields_df = _split_fields(
        cut_records(lines, layout, first_line_text, len(names)),
        list(field_by_name.values()),
        layout,
    )
    inferred_types = _infer_types(
        fields_df,
        [
            field_by_name[name.lower()]
            for name, dtype in declared_types.items()
            if dtype is None
        ],
        layout,
    )
    columns = {
        name: (
            field_by_name[name.lower()],
            dtype or inferred_types[field_by_name[name.lower()]],
        )
        for name, dtype in declared_types.items()
    }
    cast_exprs = {
        f"{field}_typed": _typed(field, dtype, layout)
        for field, dtype in columns.values()
    }
    row_sql = ", ".join(
        f"{field}_typed AS {quoted(name)}" for name, (field, _) in columns.items()
    )
    validation_sql = f"inline(array(struct(struct({row_sql}) AS row, {_build_error_reason_sql(columns, layout)} AS reason)))"
    return CsvTable(
        fields_df.select("*", *aliased_columns(cast_exprs)).selectExpr(
            "file", "record", validation_sql
        )
    )


def open_csv_sources(
    spark: SparkSession,
    sources: Mapping[str, Mapping[str, Any]],
    schema: StructType | str,
    name_column: str = "source",
) -> CsvTable:
    """Union CSV sources with different layouts into one table, with the source name as the first column.

    Each source specifies a ``path`` and options for :func:`open_csv`. Records are parsed once and checkpointed.
    """
    if not sources:
        raise ValueError("At least one source is needed")

    def read_source(name: str) -> DataFrame:
        row_sql = f"struct({text(name)} AS {quoted(name_column)}, row.*) AS row"
        records = open_csv(spark, schema=schema, **sources[name]).records
        return records.selectExpr(
            "file", "IF(reason IS NULL, NULL, record) AS record", row_sql, "reason"
        )

    return CsvTable(
        materialize(
            reduce(DataFrame.union, map_concurrently(spark, read_source, sources))
        )
    )


def read_csv(
    spark: SparkSession, path: str, schema: Schema = None, **options: object
) -> DataFrame:
    """Read typed rows with :func:`open_csv`, failing the job on any malformed record."""
    raise_error_sql = "raise_error(concat('Malformed record in ', file, ', ', reason, ': ', left(record, 200)))"
    records = open_csv(spark, path, schema, **options).records
    return records.where(f"IF(reason IS NULL, true, {raise_error_sql})").select("row.*")


def read_applications(
    spark: SparkSession, data_dir: str, labeled: bool = True, schema: Schema = None
) -> DataFrame:
    """Read a folder's ``application_train.csv``, or its unlabelled ``application_test.csv``."""
    return read_csv(
        spark, f"{data_dir}/application_{'train' if labeled else 'test'}.csv", schema
    )


def _resolve_column_names(
    first_line_text: str, layout: CsvLayout, schema: Schema
) -> list[str]:
    first_row = next(
        csv.reader([first_line_text], delimiter=layout.sep, quotechar=layout.quote)
    )
    if layout.names or layout.header:
        return deduplicate_names(
            name or "unnamed" for name in layout.names or first_row
        )
    return list(
        _resolve_declared_types(
            schema, [f"c{index}" for index in range(len(first_row) or 1)]
        )
    )


def _resolve_declared_types(
    schema: Schema, header: Sequence[str]
) -> dict[str, str | None]:
    if isinstance(schema, str | StructType):
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return {field.name: field.dataType.simpleString() for field in struct_type}
    return {name: schema and schema(name) for name in header}


def _split_fields(
    records: DataFrame, fields: Sequence[str], layout: CsvLayout
) -> DataFrame:
    """Split each record into string columns and flag field count mismatches in ``uneven``."""
    overrides = {
        "sep": layout.sep,
        "quote": layout.quote,
        "escape": layout.quote,
        "columnNameOfCorruptRecord": "uneven",
    }
    csv_options = {key: str(value) for key, value in (CSV_DIALECT | overrides).items()}
    string_schema = ", ".join(f"{name} string" for name in [*fields, "uneven"])
    # Split unquoted records on the delimiter, which is far cheaper than setting up the CSV parser.
    has_quote = col("record").contains(layout.quote)
    separator = layout.sep if layout.sep.isalnum() else f"\\{layout.sep}"
    split_col = when(~has_quote, split("record", lit(separator))).alias("cut")
    parsed_col = when(has_quote, from_csv("record", string_schema, csv_options)).alias(
        "parsed"
    )
    # Wrapping the expressions in a generator stops Spark from re-evaluating them in each filter on their fields.
    parsed_df = records.select(
        "file", "record", inline(array(struct(split_col, parsed_col)))
    )
    field_exprs = {
        field: f"IF(cut IS NULL, parsed.{field}, get(cut, {index}))"
        for index, field in enumerate(fields)
    }
    field_exprs["uneven"] = (
        f"IF(cut IS NULL, parsed.uneven IS NOT NULL, size(cut) <> {len(fields)})"
    )
    nullify_exprs = {
        field: nullify_missing_markers(field, sorted({"", *layout.missing_markers}))
        for field in fields
    }
    return parsed_df.select("file", "record", *aliased_columns(field_exprs)).select(
        "file", "record", "uneven", *aliased_columns(nullify_exprs)
    )


def _infer_types(
    fields_df: DataFrame, names: Sequence[str], layout: CsvLayout
) -> dict[str, str]:
    if not names:
        return {}
    is_integer = (
        f"value RLIKE {text(INTEGER_PATTERN)} AND try_cast(value AS bigint) IS NOT NULL"
    )
    is_decimal = (
        f"value RLIKE {text(DECIMAL_PATTERN)} OR lower(value) IN ('inf', '-inf')"
    )
    narrowest_type = f"CASE WHEN every({is_integer}) THEN 'bigint' WHEN every({is_decimal}) THEN 'double' ELSE 'string' END"
    values_df = stack_categories(fields_df, names).where("category IS NOT NULL")
    values_df = values_df.withColumn("value", expr(layout.plain_number("category")))
    type_by_index = dict(
        map(
            tuple,
            values_df.groupBy("column_index")
            .agg(*aliased_columns({"type": narrowest_type}))
            .collect(),
        )
    )
    return {
        name: type_by_index.get(index, "double") for index, name in enumerate(names)
    }


def _is_numeric_type(dtype: str) -> bool:
    return isinstance(DataType.fromDDL(dtype), NumericType)


def _typed(field: str, dtype: str, layout: CsvLayout) -> str:
    """Return a SQL expression that casts a field to ``dtype``, yielding null if it cannot be parsed."""
    if layout.date_format and dtype in _TIME_TYPES:
        return f"CAST({layout.moment(field)} AS {dtype})"
    return f"try_cast({layout.plain_number(field) if _is_numeric_type(dtype) else field} AS {dtype})"


def _build_error_reason_sql(
    columns: Mapping[str, tuple[str, str]], layout: CsvLayout
) -> str:
    """Return a SQL expression for a record's first validation error, given each column's field and data type."""
    error_reasons = {
        f"contains(record, {text(layout.quote)}) AND NOT {layout.is_complete('record')}": "unclosed or misplaced quote",
        "uneven": "more or fewer fields than the header",
    }
    for name, (field, dtype) in columns.items():
        if _is_numeric_type(dtype) or layout.date_format and dtype in _TIME_TYPES:
            type_label = "date" if dtype in _TIME_TYPES else "number"
            error_reasons[f"{field} IS NOT NULL AND {field}_typed IS NULL"] = (
                f"unreadable {type_label} in {name}"
            )
    return f"CASE {' '.join(f'WHEN {condition} THEN {text(reason)}' for condition, reason in error_reasons.items())} END"
