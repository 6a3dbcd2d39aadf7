"""Searches by position: connected subscribers near an open request, and subscribers who signed up twice.

Both place positions in cubes in space, so nothing is compared with everything and no distance is out of reach.
"""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibremart.functions.positions import great_circle_m, in_space, is_located
from fibremart.functions.text import plain_letters, trimmed
from fibremart.operators.analyses import installation_backlog
from fibremart.operators.joins import broadcast_if_small
from fibremart.session import cut_lineage

AXES = ("x", "y", "z")

# Sides of the nested cubes: the smallest in metres, and how many levels there are, each twice as wide as the one below.
# Wider steps would open many more cubes for each client than can hold a neighbour.
SMALLEST_CUBE_M = 32
CUBE_LEVELS = 18


def _around(cube: str, steps: int = 1) -> Column:
    """The cube that lies ``steps`` levels above ``cube`` and holds it."""
    return F.struct(*(F.shiftright(f"{cube}.{a}", steps).alias(a) for a in AXES))


def _narrow_down(frontier: DataFrame, cubes: DataFrame, side: int, wanted: int) -> DataFrame:
    """Replace each client's cubes by those cubes inside them that may hold one of the ``wanted`` nearest.

    The nearest lie no farther than the far corners of cubes that together hold enough subscribers, so a cube whose near
    side is beyond that is left. A metre and a half more keeps all that are equally far in whole metres.
    """
    low = {a: F.col(f"cube.{a}") * side for a in AXES}
    near = F.sqrt(sum(F.greatest(low[a] - F.col(a), F.col(a) - low[a] - side, F.lit(0.0)) ** 2 for a in AXES))
    far = F.sqrt(sum(F.greatest(F.abs(F.col(a) - low[a]), F.abs(low[a] + side - F.col(a))) ** 2 for a in AXES))
    client = Window.partitionBy("client_id")
    inside = frontier.join(broadcast_if_small(cubes), "parent").withColumns({"_near": near, "_far": far})
    held = inside.withColumn("_held", F.sum("members").over(client.orderBy("_far")))
    reach = F.min(F.when(F.col("_held") >= wanted, F.col("_far"))).over(client)
    return held.withColumn("_reach", reach).where(F.col("_reach").isNull() | (F.col("_near") <= F.col("_reach") + 1.5)).select(
        "client_id", "latitude", "longitude", *AXES, F.col("cube").alias("parent"))


def nearest_subscribers(asking: DataFrame, connected: DataFrame, k: int) -> DataFrame:
    """client_id, neighbour_rank, neighbour_id and distance_m of the ``k`` nearest ``connected`` clients of each one ``asking``.

    Both have client_id, latitude and longitude of known positions. Goes from wide cubes to narrow ones and opens only
    those that can hold a neighbour, however dense or remote the place. Of clients at one and the same position only the
    first ``k + 1`` can ever be reported.
    """
    same_place = Window.partitionBy("latitude", "longitude").orderBy("client_id")
    smallest = F.struct(*(F.floor(F.col(a) / SMALLEST_CUBE_M).cast("int").alias(a) for a in AXES))
    members = cut_lineage(
        connected.withColumn("_n", F.row_number().over(same_place)).where(F.col("_n") <= k + 1).select("*", *in_space())
        .select(F.col("client_id").alias("neighbour_id"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), smallest.alias("parent")))
    smallest_cubes = cut_lineage(members.groupBy(F.col("parent").alias("cube")).agg(F.count(F.lit(1)).alias("members")))
    eighths = F.array(*(F.struct(*(F.lit(i).alias(a) for i, a in zip(corner, AXES))) for corner in product((-1, 0), repeat=3)))
    frontier = asking.select("client_id", "latitude", "longitude", *in_space(), F.explode(eighths).alias("parent"))
    for level in reversed(range(CUBE_LEVELS)):
        cubes = smallest_cubes.groupBy(_around("cube", level).alias("cube")).agg(F.sum("members").alias("members"))
        frontier = _narrow_down(frontier, cubes.withColumn("parent", _around("cube")), SMALLEST_CUBE_M * 2**level, k + 1)
        if level % 3 == 0:  # planning time grows much faster than the number of levels in one plan
            frontier = cut_lineage(frontier)
    metres = F.round(great_circle_m(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))).cast("int")
    found = frontier.join(members, "parent").where(F.col("neighbour_id") != F.col("client_id")).withColumn("distance_m", metres)
    rank = F.row_number().over(Window.partitionBy("client_id").orderBy("distance_m", "neighbour_id"))
    return found.withColumn("neighbour_rank", rank).where(F.col("neighbour_rank") <= k).select(
        "client_id", "neighbour_rank", "neighbour_id", "distance_m")


def nearest_connected_neighbours(
    soumissions: DataFrame, installations: DataFrame, abonnes: DataFrame, abonnements: DataFrame, as_of: date, k: int = 3,
) -> DataFrame:
    """For each open request, the ``k`` nearest other subscribers with a period running on ``as_of``.

    A request whose client or position is unknown, or that has no neighbour, keeps one row without neighbour.
    """
    requests = installation_backlog(soumissions, installations, as_of).select("soumission_id", "client_id")
    places = abonnes.where(is_located()).select(F.col("id").alias("client_id"), "latitude", "longitude")
    running = abonnements.where(F.lit(as_of).between(F.col("date_debut"), F.col("date_fin"))).select("client_id").distinct()
    nearest = nearest_subscribers(places.join(requests, "client_id", "left_semi"), places.join(running, "client_id", "left_semi"), k)
    return requests.join(nearest, "client_id", "left").select(
        "soumission_id", F.coalesce("neighbour_rank", F.lit(1)).alias("neighbour_rank"), "neighbour_id", "distance_m")


# Side of the cubes in which names are compared, in metres. Only records near a side are compared in several cubes.
NAME_CUBE_M = 1000


def _name_parts(edits: int, dropped: int = 0, shift: int = 0) -> list[Column]:
    """Hashes of ``edits + 1`` parts of equal length of a name that is ``dropped`` shorter, read ``shift`` further on."""
    length = F.length("name") - dropped
    cuts = [F.floor(length * i / (edits + 1)).cast("int") for i in range(edits + 2)]
    return [F.xxhash64(F.lit(i), length, F.substring("name", cuts[i] + shift + 1, cuts[i + 1] - cuts[i])) for i in range(edits + 1)]


def similar_subscribers(abonnes: DataFrame, max_edits: int = 2, max_metres: int = 100) -> DataFrame:
    """Pairs of subscribers at most ``max_metres`` apart whose full names differ by at most ``max_edits`` letters.

    Case, accents and white space around names don't count. Unknown positions and NULL names match nobody. Of
    ``edits + 1`` parts of a name, ``edits`` changes leave one whole, which the other name holds at nearly the same place:
    names that share such a part in a cube are compared, each pair of names once however many subscribers bear them.
    """
    name = F.concat(plain_letters(trimmed("nom")), F.lit(" "), plain_letters(trimmed("prenom")))
    people = abonnes.where(is_located()).select("id", name.alias("name"), "latitude", "longitude", *in_space()).where("name IS NOT NULL")
    reach = max_metres + 1

    def cube(a: str, by: int = 0) -> Column:
        return F.floor((F.col(a) + by) / NAME_CUBE_M).cast("int")

    own = people.select(F.struct(*(cube(a).alias(a) for a in AXES)).alias("cube"), F.col("name").alias("_a"), F.col("id").alias("client_id"),
                        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    around = people
    for a in AXES:
        around = around.withColumn(f"_{a}", F.explode(F.sequence(cube(a, -reach), cube(a, reach))))
    around = around.select(F.struct(*(F.col(f"_{a}").alias(a) for a in AXES)).alias("cube"), "name", "id", "latitude", "longitude")

    names = around.select("cube", "name").distinct()
    moved = [part for dropped in range(max_edits + 1) for shift in range(-max_edits, max_edits + 1)
             if abs(shift) + abs(dropped - shift) <= max_edits for part in _name_parts(max_edits, dropped, shift)]
    # Sizes guessed from the files leave out that rows multiply here, so joins are told to sort and merge: none is broadcast.
    whole = names.select("cube", F.col("name").alias("_a"), F.explode(F.array_distinct(F.array(*_name_parts(max_edits)))).alias("part"))
    sought = names.select("cube", F.col("name").alias("_b"), F.explode(F.array_distinct(F.array(*moved))).alias("part"))
    alike = whole.join(sought.hint("merge"), ["cube", "part"]).withColumn("name_distance", F.levenshtein("_a", "_b", max_edits)).where("name_distance >= 0")
    alike = alike.select("cube", F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b"), "name_distance").distinct()
    both_ways = F.array_distinct(F.array(F.struct("_a", "_b"), F.struct(F.col("_b").alias("_a"), F.col("_a").alias("_b"))))
    alike = alike.select("cube", "name_distance", F.inline(both_ways))

    metres = great_circle_m(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude"))
    pairs = alike.join(own.hint("merge"), ["cube", "_a"]).join(around.withColumnRenamed("name", "_b").hint("merge"), ["cube", "_b"])
    return pairs.where(F.col("client_id") < F.col("id")).withColumn("_m", metres).where(F.col("_m") <= max_metres).select(
        "client_id", F.col("id").alias("other_id"), "name_distance", F.round("_m").cast("int").alias("distance_m"))
