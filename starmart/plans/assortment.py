"""What to keep in stock: items ranked by what they bring in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import ranked_totals
from starmart.plans.star import FACT_CTE
from starmart.sources.staged import SALES_TYPED_CTE

#: Percent of all revenue that the items before one may hold at most, for the first two classes.
CLASSES = {"A": 80, "B": 95}


def item_abc_classes(fact: DataFrame) -> DataFrame:
    """Every item's revenue, rank, cumulative share and class, over the whole assortment.

    Revenue is counted in whole cents, so shares and classes are exact. Items with equal revenue
    are ranked by number.
    """
    cents = F.round(F.coalesce(F.sum("sale_dollar"), F.lit(0.0)) * 100).cast("long")
    items = fact.filter(F.col("item_number").isNotNull()).groupBy("item_number").agg(cents.alias("cents"))
    ranked = ranked_totals(items, [F.desc("cents"), F.asc("item_number")], "cents")
    label = F.lit("C")
    for name, percent in reversed(CLASSES.items()):
        label = F.when(100 * F.col("total_before") < percent * F.col("total"), name).otherwise(label)
    return ranked.select(
        "item_number",
        (F.col("cents") / 100).alias("revenue"),
        F.col("position").cast("long").alias("revenue_rank"),
        F.when(F.col("total") > 0, (F.col("total_before") + F.col("cents")) / F.col("total")).alias("cumulative_share"),
        label.alias("abc_class"),
    )


ITEM_ABC_CLASSES_SQL = SALES_TYPED_CTE + FACT_CTE + """
, items AS (
  SELECT item_number, round(coalesce(sum(sale_dollar), 0) * 100)::BIGINT AS cents
  FROM fact WHERE item_number IS NOT NULL GROUP BY item_number
), ranked AS (
  SELECT *, row_number() OVER w AS revenue_rank, sum(cents) OVER w AS upto, sum(cents) OVER () AS total
  FROM items WINDOW w AS (ORDER BY cents DESC, item_number ROWS UNBOUNDED PRECEDING)
)
SELECT item_number, cents / 100 AS revenue, revenue_rank,
       CASE WHEN total > 0 THEN upto::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN 100 * (upto - cents) < 80 * total THEN 'A' WHEN 100 * (upto - cents) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""
