"""Find the lowest-cost combination of shared chargers for the vehicles at a base."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns


class ChargerCatalog:
    """The cheapest offer per capacity. Valid offers have a positive ``vehicles_served`` and ``annual_cost``."""

    def __init__(self, offers: DataFrame) -> None:
        valid_offers = offers.filter("vehicles_served > 0 AND annual_cost > 0")
        agg_exprs = named_columns(
            offer="min(struct(annual_cost, charger_id, charger_name))"
        )
        cheapest_offers = (
            valid_offers.groupBy("vehicles_served")
            .agg(*agg_exprs)
            .select("vehicles_served", "offer.*")
            .collect()
        )
        self.chargers = sorted(
            cheapest_offers,
            key=lambda row: (
                row.annual_cost / row.vehicles_served,
                row.vehicles_served,
            ),
        )

    def with_cheapest(self, df: DataFrame, demand_col: str) -> DataFrame:
        """Add the cheapest ``chargers`` that serve at least ``demand_col`` vehicles, and their ``chargers_cost``.

        Let k be the capacity of the charger with the lowest cost per vehicle. Any k chargers contain a subset
        whose total capacity is a multiple of k, which that charger can replace. Above a threshold, only that
        charger is added, so a lookup table up to the threshold covers a base of any size.
        """
        if not self.chargers:
            chargers_type = "array<struct<charger_id: bigint, charger_name: string, quantity: bigint, annual_cost: double>>"
            return df.withColumns(
                {
                    "chargers": F.lit(None).cast(chargers_type),
                    "chargers_cost": F.lit(None).cast("double"),
                }
            )
        best_capacity = self.chargers[0].vehicles_served
        max_demand = df.selectExpr(f"coalesce(max({demand_col}), 0)").first()[0]
        lookup_limit = min(
            max_demand,
            best_capacity
            * (max(charger.vehicles_served for charger in self.chargers) + 1),
        )
        extra_quantity = F.expr(
            f"greatest({demand_col} - {lookup_limit} + {best_capacity - 1}, 0) div {best_capacity}"
        )
        counts = F.from_json(
            F.lit(str(self._quantities(lookup_limit))), "array<array<bigint>>"
        )
        counts = counts[
            (F.col(demand_col) - extra_quantity * best_capacity).cast("int")
        ]

        line_items = []
        for i, charger in enumerate(self.chargers):
            quantity = counts[i] + (extra_quantity if i == 0 else 0)
            fields = named_columns(
                charger_id=F.lit(charger.charger_id).cast("bigint"),
                charger_name=F.lit(charger.charger_name).cast("string"),
                quantity=quantity,
                annual_cost=quantity * charger.annual_cost,
            )
            line_items.append(F.struct(*fields))
        with_chargers = df.withColumn(
            "chargers",
            F.filter(F.array(*line_items), lambda item: item["quantity"] > 0),
        )
        return with_chargers.withColumn(
            "chargers_cost",
            F.expr("aggregate(chargers.annual_cost, 0D, (a, b) -> a + b)"),
        )

    def _quantities(self, max_demand: int) -> list[list[int]]:
        """Compute the optimal quantity of each charger for 0 to ``max_demand`` vehicles by dynamic programming."""
        solutions = [(0.0, [0] * len(self.chargers))]
        for demand in range(1, max_demand + 1):
            subsolutions = [
                solutions[max(demand - charger.vehicles_served, 0)]
                for charger in self.chargers
            ]
            cost, best_index = min(
                (subsolutions[i][0] + charger.annual_cost, i)
                for i, charger in enumerate(self.chargers)
            )
            solutions.append(
                (
                    cost,
                    [
                        count + (i == best_index)
                        for i, count in enumerate(subsolutions[best_index][1])
                    ],
                )
            )
        return [counts for _, counts in solutions]
