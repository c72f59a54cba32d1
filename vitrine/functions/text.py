"""Text rules of the operational data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer type labels, as the operational system names them.
PERSON = "Pessoa Física"
COMPANY = "Pessoa Jurídica"
UNCLASSIFIED = "Não Classificado"


def classify_tax_id(c) -> Column:
    """Customer type from the tax id's length in characters.

    11 characters is a person, 14 a company, anything else (null included) is
    unclassified. Punctuation is not removed, so a punctuated personal id of 14
    characters counts as a company.
    """
    c = F.col(c) if isinstance(c, str) else c
    n = F.length(c)
    return (
        F.when(n == 11, F.lit(PERSON))
        .when(n == 14, F.lit(COMPANY))
        .otherwise(F.lit(UNCLASSIFIED))
    )


def normalize_status(c) -> Column:
    """Status trimmed and case-folded; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))
