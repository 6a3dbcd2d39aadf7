"""A plan of visits for open installation requests, within what the installers can do in a day.

Installers work in fixed pairs, in order of hiring, so the pairs that may serve a request are always the first ones. The
next request in line goes to the pair with the fewest visits among them. Each pair's visits follow one another without gaps,
so numbers of requests and pairs per day tell the whole plan: pairs with equally many visits form a block, and the requests
of one date fill the lowest blocks up. That is worked out once for each date; requests then find their place by their number.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibremart.functions.dates import add_business_days
from fibremart.operators.analyses import installation_backlog
from fibremart.operators.joins import broadcast_if_small
from fibremart.session import cut_lineage

VISITS_A_DAY = 3
FIRST_VISIT_DAY = 2  # business days after the reporting day


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """The rows with ``number``, their place from 0 in the given order, sorted in parallel whatever values repeat."""
    parts = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return parts.withColumn("_part", part).join(F.broadcast(starts), "_part").select(*df.columns, place.alias("number"))


def fill_days(requests: list[tuple[date, int]], hired: list[tuple[date, int]]) -> list[tuple]:
    """Where the requests of each date go: (date, first number, end number, first pair, pairs, visits each has had).

    ``requests`` and ``hired`` count requests and installers per date, in order of date. The pairs of a run take its
    requests in turn.
    """
    pairs = sum(n for _, n in hired) // 2
    blocks = [(0, pairs, 0)]  # first pair, end, visits; the fewest visits last
    runs, number, known, staff = [], 0, 0, 0
    for day, left in requests:
        while known < len(hired) and hired[known][0] <= day:
            staff, known = staff + hired[known][1], known + 1
        end = staff // 2 if staff >= 2 else pairs
        later = []  # blocks of pairs that are too new for this date
        while blocks and blocks[-1][1] > end:
            first, last, visits = blocks.pop()
            later.append((max(first, end), last, visits))
            if first < end:
                blocks.append((first, end, visits))
        while left:
            first, last, visits = blocks.pop()
            width = last - first
            room = (blocks[-1][2] - visits) * width if blocks else left
            taken = min(left, room)
            if taken:
                runs.append((day, number, number + taken, first, width, visits))
            number, left = number + taken, left - taken
            rounds, extra = divmod(taken, width)
            if blocks and blocks[-1][2] == visits + rounds:
                first = blocks.pop()[0]
                blocks.append((first, last, visits + rounds))
            else:
                if extra:
                    blocks.append((first, last - width + extra, visits + rounds + 1))
                blocks.append((last - width + extra, last, visits + rounds))
        blocks += reversed(later)
    return runs


def plan_open_visits(soumissions: DataFrame, installations: DataFrame, techniciens: DataFrame, as_of: date) -> DataFrame:
    """A day and a crew of two for every open request, the oldest first.

    Installers hired by the request's date may serve it, or all if those are fewer than two. Without two installers
    there is no day and no crew. The Spark driver sees one count per date, never requests.
    """
    spark = soumissions.sparkSession
    requests = numbered(installation_backlog(soumissions, installations, as_of).select("soumission_id", "date_soumission"),
                        "date_soumission", "soumission_id")
    staff = techniciens.select(F.to_date("created_at").alias("hired"), "id").where(F.col("hired") <= F.lit(as_of))
    per_date = requests.groupBy("date_soumission").count().orderBy("date_soumission").collect()
    hired = staff.groupBy("hired").count().orderBy("hired").collect()
    none = F.lit(None)
    if sum(r[1] for r in hired) < 2:
        return requests.select("soumission_id", none.cast("date").alias("planned_date"), none.cast("array<string>").alias("technician_ids"))
    runs = spark.createDataFrame(fill_days([tuple(r) for r in per_date], [tuple(r) for r in hired]),
                                 "date_soumission date, low long, high long, pair long, pairs long, visits long")
    crews = numbered(staff, "hired", "id").groupBy(F.floor(F.col("number") / 2).alias("crew")).agg(
        F.sort_array(F.collect_list("id")).alias("technician_ids"))
    turn = F.col("number") - F.col("low")
    placed = requests.join(F.broadcast(runs), "date_soumission").where((turn >= 0) & (F.col("number") < F.col("high"))).select(
        "soumission_id", (F.col("pair") + turn % F.col("pairs")).alias("crew"), (F.col("visits") + F.floor(turn / F.col("pairs"))).alias("_visit"))
    day = add_business_days(F.lit(as_of), F.floor(F.col("_visit") / VISITS_A_DAY) + FIRST_VISIT_DAY)
    return placed.join(broadcast_if_small(crews), "crew").select("soumission_id", day.alias("planned_date"), "technician_ids")
