"""Carry a table's other columns through work on its texts, whatever they are called."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(column: str) -> Column:
    """The column of exactly this name, dots included."""
    return F.col("`" + column.replace("`", "``") + "`")


def packed(docs: DataFrame, text_column: str, **marks: Column) -> Column:
    """A struct ``rest`` of every column but the text, by position, and of ``no_text`` and other marks."""
    marks = {"no_text": named(text_column).isNull(), **marks}
    columns = [named(c).alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text_column]
    return F.struct(*[mark.alias(name) for name, mark in marks.items()], *columns).alias("rest")


def unpacked(docs: DataFrame, text_column: str, text: Column | None, replaced: Iterable[str]) -> list[Column]:
    """The columns of ``docs`` from ``rest``, with ``text`` in its place (NULL: left out).

    Columns that ``replaced`` names, in any case, are left out, as Spark could not tell them from the new ones.
    """
    replaced = {name.lower() for name in replaced}
    return [
        text.alias(c) if c == text_column else F.col(f"rest.c{i}").alias(c)
        for i, c in enumerate(docs.columns)
        if c.lower() not in replaced and (c != text_column or text is not None)
    ]
