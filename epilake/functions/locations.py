"""Location keys: country, region, locality and district codes joined by underscores."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

DECLARED_KEY_LENGTH = 10


def country(key: str = "location_key") -> Column:
    """Extract the country code, the part of the key before the first underscore."""
    return F.substring_index(key, "_", 1)


def depth(key: str = "location_key") -> Column:
    """Return the hierarchy level: 0 for a country, 1 for a region, and so on."""
    return F.octet_length(key) - F.octet_length(F.replace(key, F.lit("_")))


def ancestor_key(levels_up: Column, key: str = "location_key") -> Column:
    """Return the ancestor key ``levels_up`` levels above this one, or null if there is none."""
    num_parts = F.greatest(depth(key) + 1 - levels_up, F.lit(0))
    return F.nullif(
        F.call_function("substring_index", F.col(key), F.lit("_"), num_parts), F.lit("")
    )


def parent(key: str = "location_key") -> Column:
    """Return the parent key (the prefix before the last underscore), or null if empty or absent."""
    leaf_code = F.substring_index(key, "_", -1)
    return F.nullif(F.left(key, F.length(key) - F.length(leaf_code) - 1), F.lit(""))


def lineage(key: str = "location_key") -> Column:
    """Return an array of the key followed by its ancestors, from parent to root."""
    return F.array_compact(
        F.transform(
            F.sequence(F.lit(0), depth(key)), lambda levels: ancestor_key(levels, key)
        )
    )


def plain_form(key: str = "location_key") -> Column:
    """Normalize the key: trim spaces, uppercase ASCII letters and turn hyphens into underscores."""
    return F.translate(
        F.trim(key), string.ascii_lowercase + "-", string.ascii_uppercase + "_"
    )
