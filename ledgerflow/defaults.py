"""Default run parameters of the classification and scoring jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Process types of the account mapping; a run uses all of them unless told otherwise.
DEFAULT_PROCESS_TYPES = ["ACCR", "AP", "EXP", "GL", "PAY"]

# Tax categories every market may use, and the extra ones some markets add
# (in the order models report them).
BASE_CLASSES = ["Deductible", "Non-deductible"]
EXTRA_CLASSES = {"EU2": ["1 year", "3 years"], "AP3": ["1 year", "3 years"]}

TEXT_COLUMN = "journal_text"
TARGET_COLUMN = "tax_category"
KEY_COLUMNS = ["expense_type"]


def allowed_classes(market: str | Column = "market") -> Column:
    """Array of the tax categories allowed in the row's market."""
    m = F.col(market) if isinstance(market, str) else market
    expr = F.array(*[F.lit(c) for c in BASE_CLASSES])
    for mk, extra in EXTRA_CLASSES.items():
        expr = F.when(m == mk, F.array(*[F.lit(c) for c in BASE_CLASSES + extra])).otherwise(expr)
    return expr


def allowed_classes_for(market: str) -> list[str]:
    return BASE_CLASSES + EXTRA_CLASSES.get(market, [])
