"""Label rows using an ordered list of rules."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Column | str]
"""A ``(label, condition)`` pair, where the condition is a Column or a SQL expression."""


def first_matching_label(rules: Iterable[Rule]) -> Column:
    """Return the label of the first rule whose condition is true, or null if none matches."""
    case_expr = None
    for label, condition in rules:
        predicate = F.expr(condition) if isinstance(condition, str) else condition
        case_expr = (
            F.when(predicate, label)
            if case_expr is None
            else case_expr.when(predicate, label)
        )
    return F.lit(None).cast("string") if case_expr is None else case_expr
