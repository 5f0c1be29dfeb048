r"""Parse and serialize the exports' strict CSV dialect using built-in Spark expressions.

Each line is one record, and fields map to table columns by position. Whitespace is not trimmed.
An unquoted field that is empty or `\N` is null. If quoting is enabled, a whole field may be
double-quoted, with embedded quotes doubled; `""` is then an empty string and `"\N"` is literal text.

Spark's CSV reader is too permissive for a load that must account for every line: it skips empty
lines, repairs stray quotes and cannot distinguish a quoted null marker from an unquoted one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    replace,
    timestamp_add,
    unix_micros,
    when,
    year,
)

from spectadeck.functions.text import sql_literal
from spectadeck.operators.integrity import FAULT
from spectadeck.schema import Table

MALFORMED = "malformed"
BAD_VALUE = "bad_value"
UNWRITABLE = "unwritable"

# Matches one field and its delimiter. Possessive quantifiers prevent a stack overflow in the regex
# engine on long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^"{delimiter}]*+){delimiter}'

# Accepted input formats for each type. Timestamps without a zone offset are treated as UTC.
_INTEGER_PATTERN = r"\A-?[0-9]+(\.0)?\z"
_TRUE_VALUES = ("true", "yes", "1")
_FALSE_VALUES = ("false", "no", "0")
_LOCAL_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)
_ZONE_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})"


@dataclass(frozen=True)
class Dialect:
    """CSV format options: the field delimiter and whether fields may be quoted."""

    delimiter: str = ","
    enclosed: bool = True

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or self.delimiter.isalnum()
            or self.delimiter in '"\\\r\n'
        ):
            raise ValueError(f"{self.delimiter!r} cannot separate fields")


def parse_records(lines_df: DataFrame, table: Table, dialect: Dialect) -> DataFrame:
    """Parse the CSV record in `line_text` and append the table's typed columns.

    `fault` is 'malformed' for a wrong field count or a misplaced quote, 'bad_value' if a field
    cannot be cast to its column's type, and null otherwise.
    """
    any_cast_failed = (
        " OR ".join(_cast_failed_sql(name) for name in _non_string_columns(table))
        or "false"
    )
    fault_sql = f"CASE WHEN _malformed THEN '{MALFORMED}' WHEN {any_cast_failed} THEN '{BAD_VALUE}' END"
    return _parse_fields(lines_df, table, dialect).selectExpr(
        *(f"`{name}`" for name in (*lines_df.columns, *table.columns)),
        f"{fault_sql} AS {FAULT}",
    )


def find_type_errors(lines_df: DataFrame, table: Table, dialect: Dialect) -> DataFrame:
    """Return one row per field that fails to cast, adding `column_name` and `raw_value`.

    A malformed line yields a single row, with '*' as the column name and the full line as the value.
    """
    field_errors_sql = ", ".join(
        f"if({_cast_failed_sql(name)}, {_error_struct_sql(name, f'`_raw_{name}`')}, NULL)"
        for name in _non_string_columns(table)
    )
    errors_sql = f"if(_malformed, array({_error_struct_sql('*', 'line_text')}), array_compact(array({field_errors_sql})))"
    return _parse_fields(lines_df, table, dialect).select(
        *lines_df.columns, inline(F.expr(errors_sql))
    )


def format_records(df: DataFrame, table: Table, dialect: Dialect) -> DataFrame:
    """Serialize each row to a `line_text` column that round-trips through `parse_records`.

    `fault` is 'unwritable' if a string contains a line break, a timestamp is outside the years
    1 to 9999, or a field needs quotes and the dialect does not allow them.
    """
    fields, unwritable_conditions = [], []
    for name, sql_type in table.columns.items():
        text, is_unwritable = _serialize_value(col(name), sql_type)
        needs_quotes = text.isin("", "\\N") | text.contains(dialect.delimiter)
        if dialect.enclosed:
            quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
            text = when(needs_quotes | text.contains('"'), quoted).otherwise(text)
        fields.append(coalesce(text, lit("")))
        unwritable_conditions.append(
            is_unwritable if dialect.enclosed else is_unwritable | needs_quotes
        )
    line = concat_ws(dialect.delimiter, *fields)
    return df.withColumns(
        {"line_text": line, FAULT: when(reduce(or_, unwritable_conditions), UNWRITABLE)}
    )


def _serialize_value(value: Column, sql_type: str) -> tuple[Column, Column]:
    """Return the value as a string, and a flag that is true if it cannot be written to CSV."""
    if sql_type == "timestamp":
        epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        utc_timestamp = timestamp_add("MICROSECOND", unix_micros(value), epoch)
        return utc_timestamp.cast("string"), ~year(utc_timestamp).between(1, 9999)
    return value.cast("string"), (
        value.rlike("[\r\n]") if sql_type == "string" else lit(False)
    )


def _parse_fields(lines_df: DataFrame, table: Table, dialect: Dialect) -> DataFrame:
    """Add a `_malformed` flag, plus each column's raw text (`_raw_<name>`) and typed value."""
    delimiter_sql = sql_literal(dialect.delimiter)
    escaped_delimiter = f"\\{dialect.delimiter}"
    fields_sql = f"split(line_text, {sql_literal(escaped_delimiter)})"
    malformed_sql = f"size(_fields) != {len(table.columns)}"
    if dialect.enclosed:
        pattern_sql = sql_literal(_FIELD_PATTERN.format(delimiter=escaped_delimiter))
        matches_sql = (
            f"regexp_extract_all(line_text || {delimiter_sql}, {pattern_sql}, 1)"
        )
        fields_sql = f"""if(contains(line_text, '"'), {matches_sql}, {fields_sql})"""
        # Matching stops at the first misplaced quote, leaving the rest of the line unmatched.
        malformed_sql += f" OR array_join(_fields, {delimiter_sql}) != line_text"

    # Use a single transform over the fields, because per-column codegen would exceed the JVM's
    # method size limit for compilation.
    texts_sql = (
        f"transform(_fields, field -> {_field_text_sql('field', dialect.enclosed)})"
    )
    raw_exprs = [
        f"get(_texts, {index}) AS `_raw_{name}`"
        for index, name in enumerate(table.columns)
    ]
    cast_exprs = [
        f"{_cast_sql(f'`_raw_{name}`', sql_type)} AS `{name}`"
        for name, sql_type in table.columns.items()
    ]
    return (
        lines_df.selectExpr("*", f"{fields_sql} AS _fields")
        .selectExpr("*", f"{malformed_sql} AS _malformed", f"{texts_sql} AS _texts")
        .selectExpr("*", *raw_exprs)
        .selectExpr("*", *cast_exprs)
    )


def _field_text_sql(field: str, allow_quotes: bool) -> str:
    unquoted_field_sql = rf"if({field} IN ('', r'\N'), NULL, {field})"
    if not allow_quotes:
        return unquoted_field_sql
    quoted_field_sql = (
        f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    )
    return f"""if(startswith({field}, '"'), {quoted_field_sql}, {unquoted_field_sql})"""


def _cast_sql(expr: str, sql_type: str) -> str:
    """Build SQL that casts the string `expr` to `sql_type`, yielding null for invalid input."""
    if sql_type == "string":
        return expr
    if sql_type in ("int", "bigint"):
        digits = f"substring_index({expr}, '.', 1)"
        return f"if({expr} RLIKE r'{_INTEGER_PATTERN}', try_cast({digits} AS {sql_type}), NULL)"
    if sql_type == "boolean":
        return (
            f"CASE WHEN lower({expr}) IN {_TRUE_VALUES} THEN true"
            f" WHEN lower({expr}) IN {_FALSE_VALUES} THEN false END"
        )
    if sql_type == "timestamp":
        return (
            rf"try_cast(CASE WHEN {expr} RLIKE r'{_LOCAL_TIMESTAMP_PATTERN}\z' THEN {expr} || 'Z'"
            rf" WHEN {expr} RLIKE r'{_LOCAL_TIMESTAMP_PATTERN}{_ZONE_OFFSET_PATTERN}\z' THEN {expr} END AS timestamp_ltz)"
        )
    raise ValueError(f"CSV exports have no spelling for the type {sql_type}")


def _non_string_columns(table: Table) -> list[str]:
    return [name for name, sql_type in table.columns.items() if sql_type != "string"]


def _cast_failed_sql(name: str) -> str:
    return f"(`_raw_{name}` IS NOT NULL AND `{name}` IS NULL)"


def _error_struct_sql(column_name: str, raw_value: str) -> str:
    return f"named_struct('column_name', '{column_name}', 'raw_value', {raw_value})"
