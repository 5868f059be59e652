"""Parse and aggregate recalled product quantities from free text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Captures a leading number, with optional thousands separators, and the word that follows it.
QUANTITY_PATTERN = r"\A *((?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]+)(?:\.[0-9]+)?) *(\p{L}+)"


def with_quantity(records: DataFrame) -> DataFrame:
    """Add the leading ``amount`` and lowercase ``unit`` of ``product_quantity`` (null if no match)."""
    amount_text, unit = (
        F.nullif(
            F.regexp_extract("product_quantity", QUANTITY_PATTERN, group), F.lit("")
        )
        for group in (1, 2)
    )
    amount = F.replace(amount_text, F.lit(",")).cast("double")
    return records.withColumns({"amount": amount, "unit": F.lower(unit)})


def sum_quantities_by_unit(quantities: DataFrame) -> DataFrame:
    """Count recalls and sum their amounts per year, class and unit. Units are not converted."""
    grouped = quantities.groupBy("year", "classification", "unit")
    return grouped.agg(
        F.count("*").alias("recalls"), F.sum("amount").alias("total_amount")
    )
