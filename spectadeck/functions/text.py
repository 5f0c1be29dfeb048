"""Helpers for parsing the event log's free-form text columns and escaping SQL string literals."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, translate, trim, when


def parse_card_id(item: Column | str) -> Column:
    """Parse one item of a comma-separated card list as a card id, or return null if invalid."""
    text = trim(item)
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def normalize_label(label: Column | str) -> Column:
    """Trim a label and lowercase its ASCII letters, returning null if the result is empty.

    Non-ASCII letters keep their case, since lowercasing them is locale-dependent.
    """
    return nullif(translate(trim(label), ascii_uppercase, ascii_lowercase), lit(""))


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
