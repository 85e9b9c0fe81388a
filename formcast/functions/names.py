"""Keys and folder names derived from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    greatest,
    least,
    left,
    lit,
    md5,
    regexp_replace,
)


def pair_key(first: Column, second: Column) -> Column:
    """Build an order-independent label for two names, such as "BOS-LAL".

    Labels can collide when names contain hyphens, so group by the names instead of the label.
    """
    return concat_ws("-", least(first, second), greatest(first, second))


def safe_folder_name(text: Column) -> Column:
    """Build a short ASCII folder name from a sanitized prefix and a hash of the full text.

    Raw text is unsafe: it can be empty or too long, and file systems differ in how they handle
    case and Unicode.
    """
    prefix = left(regexp_replace(text, "[^A-Za-z0-9_-]", "_"), lit(48))
    return concat_ws("-", prefix, md5(text))
