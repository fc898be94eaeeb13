"""Column expressions: fingerprints, lenient casts, text parsers and bands."""

from estatekit.functions.columns import (
    area_band, fingerprint, lease_band, lease_years_decimal, lenient_numeric,
    mean_as_double, month_date, null_missing, price_per_sqm, price_tier,
    remaining_lease_months, remaining_lease_years, storey_max, storey_min,
)
