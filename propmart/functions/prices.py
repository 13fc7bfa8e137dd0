"""Aggregate sales measures, defined once to keep all reports consistent."""

SALE_COUNT = "count(*) AS sale_count"
TOTAL_VALUE = "sum(valeur_fonciere) AS total_value"
# Computed from the exact decimal sum, so the result does not depend on summation order.
MEAN_VALUE = (
    "try_divide(double(sum(valeur_fonciere)), count(valeur_fonciere)) AS mean_value"
)
PRICE_MEASURES = (SALE_COUNT, TOTAL_VALUE, MEAN_VALUE)


def cast_to_sum_type(amount: str) -> str:
    """Cast ``amount`` to the decimal type used for sums of prices or areas."""
    return f"CAST({amount} AS DECIMAL(25, 2))"
