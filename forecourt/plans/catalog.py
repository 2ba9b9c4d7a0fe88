"""Catalogue removal requests against the priced-car model.

A request removes a colour or a car.  Removing a colour deletes its
car/colour bridge rows (the bridge cascades); removing a car that any sale
refers to is refused, because the sales fact does not cascade.  Requests
are applied in (requested_at, removal_id) order, and the only way they
interact is that a removed member cannot be removed again, and a bridge
row is deleted by whichever request reaches it first.  Both are resolved
with set operations instead of a loop over requests:

* per member, the first matching request (by request order) that is
  allowed to remove it is ``removed``; later ones are ``not_found``;
* per bridge row, the earlier of its car's and its colour's removals is
  the request that deleted it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _first_per_member(matched: DataFrame, member: str) -> DataFrame:
    w = Window.partitionBy(member).orderBy(F.col("requested_at").asc(), F.col("removal_id").asc())
    return matched.withColumn("_first", F.row_number().over(w) == 1)


def apply_removals(removals: DataFrame, cars: DataFrame, colors: DataFrame,
                   car_colors: DataFrame, sales: DataFrame) -> dict:
    """Outcome per request and the new colors, cars and car_colors tables.

    ``cars`` has car_id, brand_name, gasoline_consumption and price;
    ``colors`` color_id and color_name; ``car_colors`` car_id and color_id;
    ``sales`` car_id.  Returns a dict with ``outcomes`` (removal_id, kind,
    outcome, bridge_rows_removed) and the three new tables.
    """
    requests = removals.select("removal_id", "requested_at", "kind", "car_name",
                               "gasoline_consumption", "price", "color_name")
    colour_req = (requests.where(F.col("kind") == "colour")
                          .join(colors, "color_name", "left")
                          .select("removal_id", "requested_at", "kind", "color_id"))
    car_keys = cars.select("car_id", F.col("brand_name").alias("_name"),
                           F.col("gasoline_consumption").alias("_gc"), F.col("price").alias("_price"))
    car_req = (requests.where(F.col("kind") == "car")
                       .join(car_keys,
                             (F.col("car_name") == F.col("_name")) & (F.col("price") == F.col("_price"))
                             & F.col("gasoline_consumption").eqNullSafe(F.col("_gc")), "left")
                       .select("removal_id", "requested_at", "kind", "car_id"))
    sold = sales.select("car_id").distinct().withColumn("_sold", F.lit(True))
    car_req = car_req.join(sold, "car_id", "left")

    colours = _first_per_member(colour_req.where(F.col("color_id").isNotNull()), "color_id")
    colour_outcome = (colour_req.join(colours.select("removal_id", "_first"), "removal_id", "left")
                                .withColumn("outcome", F.when(F.col("_first"), "removed")
                                            .otherwise("not_found")))
    removable = car_req.where(F.col("car_id").isNotNull() & F.col("_sold").isNull())
    firsts = _first_per_member(removable, "car_id").select("removal_id", "_first")
    car_outcome = (car_req.join(firsts, "removal_id", "left")
                          .withColumn("outcome",
                                      F.when(F.col("car_id").isNull(), "not_found")
                                       .when(F.col("_sold"), "refused")
                                       .when(F.col("_first"), "removed")
                                       .otherwise("not_found")))

    removed_colours = colour_outcome.where(F.col("outcome") == "removed").select(
        "color_id", F.struct("requested_at", "removal_id").alias("_by_colour"))
    removed_cars = car_outcome.where(F.col("outcome") == "removed").select(
        "car_id", F.struct("requested_at", "removal_id").alias("_by_car"))
    bridge = (car_colors.join(removed_cars, "car_id", "left")
                        .join(removed_colours, "color_id", "left"))
    first_hit = F.least("_by_car", "_by_colour")
    deleted = (bridge.where(first_hit.isNotNull())
                     .groupBy(first_hit["removal_id"].alias("removal_id"))
                     .agg(F.count(F.lit(1)).alias("bridge_rows_removed")))

    outcomes = (colour_outcome.select("removal_id", "kind", "outcome")
                .unionByName(car_outcome.select("removal_id", "kind", "outcome"))
                .join(deleted, "removal_id", "left")
                .select("removal_id", "kind", "outcome",
                        F.coalesce("bridge_rows_removed", F.lit(0)).cast("long")
                        .alias("bridge_rows_removed")))
    return {
        "outcomes": outcomes,
        "colors": colors.join(removed_colours, "color_id", "left_anti"),
        "cars": cars.join(removed_cars, "car_id", "left_anti"),
        "car_colors": bridge.where(first_hit.isNull()).select("car_id", "color_id"),
    }
