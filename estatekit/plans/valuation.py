"""What a flat is worth next to others: comparable sales and what drives prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatekit.oracles.sql import STAGING
from estatekit.sources.tables import staged


def comparable_sales(sales: DataFrame, unkeyed: DataFrame, months: int = 6, area_range: int = 5) -> DataFrame:
    """Every sale beside what recent sales of similar flats make it worth.

    ``sales`` are staged sales; ``unkeyed`` are the same sales, with or without
    keys. Rows without a town, flat type, date, positive price or positive
    area are left out. The comparables of a sale are those of the same town
    and flat type from the ``months`` calendar months before its own, at most
    ``area_range`` square metres larger or smaller. ``expected_price`` is their
    mean price per square metre times the sale's area, ``price_ratio`` the
    price paid over that; both are NULL without comparables.

    Sales never meet one by one. They are summed per town, type, month and
    area first. Each of these cells is then added to the months that look back
    on it, and one sliding window over the areas of a month sums what lies
    within range. What is shuffled grows with the variety of flats, not with
    the number of sales.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.where(F.col("town").isNotNull() & F.col("flat_type").isNotNull() & F.col("date").isNotNull()
                        & (F.col("resale_price") > 0) & (F.col("floor_area_sqm") > 0))

    flat = ["town", "flat_type", "date", "floor_area_sqm"]
    cells = usable(unkeyed).groupBy(*flat).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("resale_price").cast("double") / F.col("floor_area_sqm")).alias("total"))
    later = F.explode(F.sequence(F.lit(0), F.lit(months))).alias("ahead")
    seen = (cells.select(*flat, "n", "total", later)
            .select("town", "flat_type", F.add_months(F.trunc("date", "month"), F.col("ahead")).alias("date"), "floor_area_sqm",
                    F.when(F.col("ahead") > 0, F.col("n")).alias("n"),
                    F.when(F.col("ahead") > 0, F.col("total")).alias("total"), (F.col("ahead") == 0).alias("sold"))
            .groupBy(*flat).agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("sold").alias("sold")))
    near = (Window.partitionBy("town", "flat_type", "date").orderBy("floor_area_sqm").rangeBetween(-area_range, area_range))
    values = staged(seen.select(*flat, "sold", F.coalesce(F.sum("n").over(near), F.lit(0)).alias("comparables"),
                                F.sum("total").over(near).alias("total"))
                    .where("sold").select(*flat[:2], F.col("date").alias("month_start"), "floor_area_sqm", "comparables",
                                          F.try_divide("total", "comparables").alias("per_sqm")))
    expected = F.col("per_sqm") * F.col("floor_area_sqm")
    return (usable(sales).withColumn("month_start", F.trunc("date", "month"))
            .join(values, ["town", "flat_type", "month_start", "floor_area_sqm"])
            .select("unique_id", "date", "town", "flat_type", "floor_area_sqm", "resale_price", "comparables",
                    expected.alias("expected_price"), (F.col("resale_price").cast("double") / expected).alias("price_ratio")))


# Below this share of its own variation, a column counts as settled by the others.
SETTLED = 1e-9


def price_drivers(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """What floor area, a higher storey and a longer lease add to the price, per town.

    For each town of ``regions``, ln(price) is explained by ln(area), the
    lower storey and the remaining lease in years, with a constant of its own
    for every flat type and year: ordinary least squares. Returns the number
    of sales, the elasticity of the area, and the percentages that a storey
    and a year of lease add. Sales that lack one of the values, or have no
    positive price and area, are left out, and so are towns whose sales do
    not settle all three effects.

    The constants are never estimated. Within a flat type and year only the
    differences from its means matter, and those are covariances, which Spark
    sums in one pass. A town comes down to three equations, solved in columns.
    """
    x = {"area": F.log("floor_area_sqm"), "storey": F.col("storey_range_min").cast("double"),
         "lease": F.col("remaining_lease_years") + F.col("remaining_lease_months") / F.lit(12.0)}
    rows = (sales.where(F.col("flat_type").isNotNull() & F.col("date").isNotNull() & F.col("storey_range_min").isNotNull()
                        & F.col("remaining_lease_years").isNotNull() & (F.col("resale_price") > 0)
                        & (F.col("floor_area_sqm") > 0))
            .join(regions.select("town").distinct(), "town", "left_semi")
            .select("town", "flat_type", F.year("date").alias("year"), *[v.alias(k) for k, v in x.items()],
                    F.log(F.col("resale_price").cast("double")).alias("price")))
    names = [*x, "price"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:] if a != "price"]
    spread = rows.groupBy("town", "flat_type", "year").agg(
        F.count(F.lit(1)).alias("n"), *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs])
    town = spread.groupBy("town").agg(
        F.sum("n").alias("sales"), *[F.sum(F.col("n") * F.col(f"{a}_{b}")).alias(f"{a}_{b}") for a, b in pairs])
    town = town.withColumns({f"all_{a}": F.col(f"{a}_{a}") for a in x})
    # Take each effect out of the columns after it; what is left of a column must not vanish.
    for i, pivot in enumerate(x):
        own, rest = f"{pivot}_{pivot}", names[i + 1:]
        town = town.where(F.col(own) > SETTLED * F.col(f"all_{pivot}"))
        town = town.withColumns({f"{a}_{b}": F.col(f"{a}_{b}") - F.col(f"{pivot}_{a}") * F.col(f"{pivot}_{b}") / F.col(own)
                                 for a, b in pairs if a in rest and b in rest})
    lease = F.col("lease_price") / F.col("lease_lease")
    town = town.withColumn("l", lease)
    town = town.withColumn("s", (F.col("storey_price") - F.col("l") * F.col("storey_lease")) / F.col("storey_storey"))
    area = (F.col("area_price") - F.col("s") * F.col("area_storey") - F.col("l") * F.col("area_lease")) / F.col("area_area")
    return town.select("town", "sales", area.alias("area_elasticity"), (100 * F.expm1("s")).alias("storey_pct"),
                       (100 * F.expm1("l")).alias("lease_year_pct"))


COMPARABLE_SALES_SQL = f"""
WITH sales AS (SELECT * FROM ({STAGING}) WHERE date BETWEEN DATE '2017-01-01' AND DATE '2026-06-30'
               AND town IS NOT NULL AND flat_type IS NOT NULL AND resale_price > 0 AND floor_area_sqm > 0),
valued AS (SELECT s.unique_id, count(c.unique_id) AS comparables,
                  avg(CAST(c.resale_price AS DOUBLE) / c.floor_area_sqm) * any_value(s.floor_area_sqm) AS expected_price
           FROM sales s LEFT JOIN sales c ON c.town = s.town AND c.flat_type = s.flat_type
                AND c.date >= s.date - INTERVAL 6 MONTH AND c.date < s.date
                AND abs(c.floor_area_sqm - s.floor_area_sqm) <= 5
           GROUP BY s.unique_id)
SELECT s.unique_id, date, town, flat_type, floor_area_sqm, resale_price, comparables, expected_price,
       CAST(resale_price AS DOUBLE) / expected_price AS price_ratio
FROM sales s JOIN valued v ON v.unique_id = s.unique_id"""
