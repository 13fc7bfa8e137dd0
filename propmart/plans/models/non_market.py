"""Score the probability that a sale has a non-market price and identify the likely cause.

The model is unsupervised. Each sale's expected price is derived from the medians of comparable
nearby sales. Each cause defines a distribution of the residual from that price, and Bayes' rule
gives its posterior probability:

* *market*: close to the expected price, within the typical spread for the property category;
* *family transfer*: about a third of the expected price;
* *token price*: a few euros, regardless of the property;
* *portfolio deal*: several times the expected price, a deed with many premises, or a total price
  repeated on more deeds in the same commune and day than expected by chance;
* *typing error*: the market price with a misplaced decimal point.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.model import Model
from propmart.operators.joins import balanced_join, lookup_left
from propmart.plans.market.prices import aggregate_parcel_land
from propmart.sources.scratch import materialize, stage

# Assumed prior probability of each non-market cause.
PRIORS = {
    "family_transfer": 0.01,
    "token_price": 0.005,
    "portfolio_deal": 0.003,
    "typing_error": 0.002,
}
TOKEN_PRICE = 10
# A deed with at least this many homes or business premises is more likely than not a portfolio.
PORTFOLIO_PREMISES = 3

# Grouping keys whose median residuals adjust the expected price, applied in order. Each value is a
# pseudo-count of zero-residual sales that shrinks the adjustment toward zero.
_BENCHMARKS = {
    ("kind",): 0,
    ("annee",): 50,
    ("kind", "code_departement"): 3,
    ("kind", "code_commune"): 3,
}
# Minimum sample sizes, so that an outlier cannot become its own benchmark.
_MIN_SALES_FOR_MEDIAN = 3
_MIN_SALES_FOR_SPREAD = 20
_DEFAULT_SPREAD, _MIN_SPREAD = 0.6, 0.15

_DEED_KEY = ("code_commune", "date_mutation", "valeur_fonciere")


def non_market_scores(model: Model) -> DataFrame:
    """Return each sale's ``expected_value``, non-market cause probabilities and their sum.

    ``likely_cause`` is the most probable cause if ``non_market_score`` is at least 0.5, else null.
    """
    sale_features = materialize(_build_sale_features(model))
    sales = lookup_left(
        _with_expected_price(sale_features),
        _find_shared_prices(sale_features),
        _DEED_KEY,
        ["same_deeds", "by_chance"],
    ).fillna({"same_deeds": 1, "by_chance": 0})

    def density_expr(mean: float | str, extra_spread: float = 0) -> str:
        """Build an unnormalised Student's t density (6 degrees of freedom), robust to outliers."""
        scale = f"hypot(spread, {extra_spread})"
        return f"coalesce(pow(1 + pow((gap - double({mean})) / {scale}, 2) / 6, -3.5) / {scale}, 1)"

    typo_densities = [
        density_expr(digits * math.log(10)) for digits in (-3, -2, -1, 1, 2, 3)
    ]
    # Odds of a portfolio based on the number of premises, regardless of price.
    portfolio_odds = f"pow(premises / {PORTFOLIO_PREMISES - 0.5}D, 8)"
    # Odds that a shared price is not coincidental, based on the deed count above a conservative
    # Poisson bound. The price is then the total value of those deeds, however many there are.
    excess_deeds = "greatest(same_deeds - 1 - by_chance - 4 * sqrt(by_chance), 0)"
    shared_price_odds = f"pow({excess_deeds} / (2 + by_chance), 4)"
    log_deed_count = "ln(greatest(same_deeds - by_chance, 2))"
    # A price is more likely to cover unlisted premises if the deed already lists several.
    premises_factor = "if(premises > 1, 10, 0.2)"
    is_token = f"(valeur_fonciere <= {TOKEN_PRICE}) IS TRUE"
    weights = {
        "family_transfer": f"{PRIORS['family_transfer']} * {density_expr(-math.log(3), 0.5)}",
        "token_price": f"{PRIORS['token_price']} * {density_expr(-math.log(10_000), 2)}",
        "portfolio_deal": f"{PRIORS['portfolio_deal']} * {premises_factor} * {density_expr(math.log(4), 0.6)}"
        f" + {portfolio_odds} * {density_expr(0, 0.5)} + {shared_price_odds} * {density_expr(log_deed_count, 0.2)}",
        "typing_error": f"{PRIORS['typing_error']} * ({' + '.join(typo_densities)}) / {len(typo_densities)}",
        "market": f"{1 - sum(PRIORS.values())} * {density_expr(0)}",
    }
    token_weights = {cause: int(cause == "token_price") for cause in weights}
    weighted_sales = sales.selectExpr(
        "*",
        *(
            f"if({is_token}, {token_weights[c]}, {weight}) AS {c}"
            for c, weight in weights.items()
        ),
    ).selectExpr("*", f"{' + '.join(weights)} AS evidence")

    cause_structs = ", ".join(
        f"struct({cause} AS weight, '{cause}' AS cause)" for cause in PRIORS
    )
    return weighted_sales.selectExpr(
        "id_mutation",
        "valeur_fonciere",
        "size * exp(expected) AS expected_value",
        *(f"{cause} / evidence AS {cause}_score" for cause in PRIORS),
        "1 - market / evidence AS non_market_score",
        f"if(market / evidence <= 0.5, greatest({cause_structs}).cause, NULL) AS likely_cause",
    )


def _build_sale_features(model: Model) -> DataFrame:
    """Return each sale's location, category (``kind``) and ``size`` in that category's pricing unit.

    Size is the built area for buildings, the unit count for premises with no built area, and the
    land area for bare land.
    """
    premises = (
        model.properties.filter("code_type_local IS NOT NULL")
        .selectExpr("*", "greatest(surface_reelle_bati, 0) AS built")
        .groupBy("id_mutation")
        .agg(
            F.expr("max(struct(built, code_type_local)).code_type_local AS main_type"),
            F.expr("nullif(sum(built), 0) AS built_area"),
            F.expr("count_if(built > 0) AS premises"),
            F.expr("count(*) AS units"),
        )
    )
    parcels = lookup_left(
        model.parcels, model.communes, ["code_commune"], ["code_departement"]
    )
    parcels = parcels.join(aggregate_parcel_land(model), "id_parcelle", "left")
    location_columns = ["code_departement", "code_commune"]
    sales = model.sales.join(premises, "id_mutation", "left")
    sales = lookup_left(
        sales,
        parcels,
        ["id_parcelle"],
        [*location_columns, "area", "code_nature_culture"],
    )
    return sales.selectExpr(
        "id_mutation",
        "date_mutation",
        "valeur_fonciere",
        *location_columns,
        "year(date_mutation) AS annee",
        "coalesce(premises, 0) AS premises",
        "double(coalesce(built_area, units, area)) AS size",
        """CASE WHEN built_area > 0 THEN 'built ' || main_type
                WHEN units > 0 THEN 'unit ' || main_type
                ELSE 'land ' || code_nature_culture END
           || if(nature_mutation LIKE '%terrain%', ' to build on', '') AS kind""",
    )


def _find_shared_prices(sales: DataFrame) -> DataFrame:
    """Find prices shared by multiple deeds in the same commune on the same day.

    ``same_deeds`` is the deed count. ``by_chance`` is the expected number of coincidental matches
    per deed: the day's other sales times the price's relative frequency on the commune's other days.
    """
    deed_counts = stage(sales.groupBy(*_DEED_KEY).agg(F.expr("count(*) AS same_deeds")))
    shared_prices = deed_counts.filter("same_deeds > 1")
    for name, keys in {
        "in_all": _DEED_KEY[:1],
        "on_day": _DEED_KEY[:2],
        "at_price": _DEED_KEY[::2],
    }.items():
        totals = deed_counts.groupBy(*keys).agg(F.sum("same_deeds").alias(name))
        shared_prices = balanced_join(shared_prices, totals, keys)
    price_frequency = "(at_price - same_deeds) / greatest(in_all - on_day, 1)"
    return shared_prices.selectExpr(
        "*", f"(on_day - 1) * {price_frequency} AS by_chance"
    )


def _with_expected_price(sales: DataFrame) -> DataFrame:
    """Add the ``expected`` log unit price, the residual (``gap``) and its robust ``spread``."""
    log_unit_price = (
        f"if(valeur_fonciere > {TOKEN_PRICE}, ln(valeur_fonciere / size), NULL)"
    )
    sales = sales.selectExpr(
        "*", f"{log_unit_price} AS gap", "double(NULL) AS expected"
    )
    # Round residuals to two decimals to limit cardinality and bound the median's memory usage.
    for keys, pseudo_count in _BENCHMARKS.items():
        shift_expr = (
            f"median(round(gap, 2)) * count(*) / (count(*) + {pseudo_count}) AS shift"
        )
        groups = sales.filter("gap IS NOT NULL").groupBy(*keys)
        shifts = groups.agg(F.expr(shift_expr), F.expr("count(*) AS sales"))
        eligible_shifts = shifts.filter(f"sales >= {_MIN_SALES_FOR_MEDIAN}")
        expected_expr = "expected + coalesce(shift, 0)" if pseudo_count else "shift"
        sales = (
            lookup_left(sales, stage(eligible_shifts), keys, ["shift"])
            .withColumn("expected", F.expr(expected_expr))
            .withColumn("gap", F.expr(f"{log_unit_price} - expected"))
            .drop("shift")
        )

    robust_spread = f"greatest(1.4826 * median(round(abs(gap), 2)), {_MIN_SPREAD})"
    spreads = sales.groupBy("kind").agg(
        F.expr(
            f"if(count(gap) >= {_MIN_SALES_FOR_SPREAD}, {robust_spread}, NULL) AS spread"
        )
    )
    sales = lookup_left(sales, stage(spreads), ["kind"], ["spread"])
    return sales.fillna({"spread": _DEFAULT_SPREAD})
