"""Small string functions the jobs share, all built from Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The summarisation prompt; ``{data}`` is replaced by the question body.
SUMMARY_TEMPLATE = "Summarize the follwoing question in two sentences: {data}"


def render_prompt(value: Column, template: str = SUMMARY_TEMPLATE, placeholder: str = "{data}") -> Column:
    """Fill the template's single placeholder with ``value``, copied literally; NULL stays NULL.

    The template is split once on the driver, so braces inside the value are never interpreted.
    """
    if template.count(placeholder) != 1:
        raise ValueError("the template must hold exactly one placeholder")
    before, after = template.split(placeholder)
    return F.when(value.isNotNull(), F.concat(F.lit(before), value, F.lit(after)))


def pad_min_length(value: Column, width: int = 6) -> Column:
    """Right-pad with spaces to at least ``width`` characters; longer text is kept whole."""
    return F.rpad(value, F.greatest(F.length(value), F.lit(width)), F.lit(" "))


def concat_dash(first: Column, last: Column) -> Column:
    """``first - last``; NULL when either part is NULL."""
    return F.concat(first, F.lit(" - "), last)
