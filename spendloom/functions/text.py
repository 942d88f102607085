"""String cleaning and model naming helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

GLOBAL_MODEL = "global_model"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the regex matches the entire string, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_null_or_empty(text: Column) -> Column:
    """Return whether the string is null or empty. Whitespace-only strings are not empty."""
    return text.isNull() | (text == "")


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def customer_model_name(customer_id: Column) -> Column:
    """Build a customer's model name, e.g. `customer_7_model`."""
    return F.concat(F.lit("customer_"), customer_id.cast("string"), F.lit("_model"))


def model_kind(model_name: Column) -> Column:
    """Return `global` for the global model and `customer` for any other."""
    return F.when(model_name == GLOBAL_MODEL, "global").otherwise("customer")
