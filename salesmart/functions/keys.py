"""Natural and surrogate keys of the star schema.

A natural key is one string: an email, or for a product its name, category,
brand and supplier email joined with ``||``.  NULL parts count as the empty
string, nothing is trimmed or case-folded, and the separator is not escaped.
The surrogate key is Spark's ``xxhash64`` (XXH64 with seed 42) of the key's
UTF-8 bytes, a signed 64-bit integer.  Hashing the joined string is not the same
as ``xxhash64(a, b, ...)``, which hashes each part separately.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"

# Staging columns that form each entity's natural key, in key order.
NATURAL_KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "customer": ("customer_email",),
    "seller": ("seller_email",),
    "store": ("store_email",),
    "supplier": ("supplier_email",),
    "product": ("product_name", "product_category", "product_brand", "supplier_email"),
}


def null_to_empty(c: Column | str) -> Column:
    """The value, or '' when it is NULL."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def natural_key(*parts: Column | str) -> Column:
    """The natural key string: the parts with NULLs made empty, joined with ``||``."""
    return F.concat_ws(KEY_SEPARATOR, *[null_to_empty(p) for p in parts])


def surrogate_key(*parts: Column | str) -> Column:
    """The signed 64-bit hash of the natural key formed by ``parts``."""
    return F.xxhash64(natural_key(*parts))


def entity_key(entity: str) -> Column:
    """The surrogate key of ``entity`` computed from a staging row."""
    return surrogate_key(*NATURAL_KEY_COLUMNS[entity])
