"""Key normalisation so that CRM and ERP identifiers can be compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source prefixes the ERP systems put in front of the CRM customer id.
DEMOGRAPHICS_PREFIX = "AZ-"
LOCATIONS_PREFIX = "LC-"


def normalize_customer_id(c: Column | str, prefix: str | None = None) -> Column:
    """Trim spaces, upper-case, then drop a leading source prefix. Zeros are kept."""
    c = F.col(c) if isinstance(c, str) else c
    upper = F.upper(F.trim(c))
    if not prefix:
        return upper
    return F.when(upper.startswith(prefix), F.substring(upper, len(prefix) + 1, 1 << 30)).otherwise(upper)


def normalize_product_key(c: Column | str) -> Column:
    """Trim spaces and upper-case a product key."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))
