"""Nearest neighbours, visit plans, repeated sign-ups, corrections and visit alerts, against brute force and their laws."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from fibremart.operators import nearby, visits
from fibremart.plans import corrections, jobs
from fibremart.sources.tables import Sources, read_source
from fibremart.streaming import visits as visit_stream
from tests.compare import assert_same_rows

AS_OF = date(2025, 12, 31)


def _metres(a, b) -> float:
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def _nearest(asking, connected, k):
    rows = []
    for client, *place in asking:
        others = sorted((round(_metres(place, p)), other) for other, *p in connected if other != client)
        rows += [(client, rank, other, m) for rank, (m, other) in enumerate(others[:k], 1)]
    return sorted(rows)


def test_nearest_subscribers_equal_brute_force(spark):
    draw = random.Random(5)
    town = [(6.37 + draw.gauss(0, 0.01), 2.42 + draw.gauss(0, 0.01)) for _ in range(600)]
    edges = [(89.9999, 10.0), (-89.9999, -170.0), (0.001, 179.9999), (0.0, -179.9999), (52.5, 13.4)]
    same_house = [(6.4, 2.5)] * 40
    places = [(f"c{i:04d}", *p) for i, p in enumerate(town + edges + same_house)]
    connected, asking = places[::2], places[::7] + places[600:612]
    columns = "client_id string, latitude double, longitude double"
    for k in (1, 3):
        found = nearby.nearest_subscribers(spark.createDataFrame(asking, columns).distinct(), spark.createDataFrame(connected, columns), k)
        assert sorted(map(tuple, found.collect())) == _nearest(sorted(set(asking)), connected, k)


def test_fewer_connected_than_wanted(spark):
    columns = "client_id string, latitude double, longitude double"
    two = spark.createDataFrame([("a", 6.0, 2.0), ("b", 48.0, 2.0)], columns)
    assert sorted(r["neighbour_id"] for r in nearby.nearest_subscribers(two, two, 3).collect()) == ["a", "b"]
    assert nearby.nearest_subscribers(two, two.limit(0), 3).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_open_request_has_neighbours_or_one_empty_row(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    rows = jobs.nearest_connected_neighbours(spark, source).collect()
    client = {r["soumission_id"]: r["client_id"] for r in jobs.installation_backlog(spark, source).collect()}
    place = {r["id"]: (r["latitude"], r["longitude"]) for r in read_source(spark, source, "abonnes").collect()}
    place = {c: p for c, p in place.items() if p != (0, 0)}
    running = {r["client_id"] for r in jobs.active_subscriptions(spark, source).select("client_id").distinct().collect()}
    connected = [(c, *place[c]) for c in running if c in place]
    expected = []
    for request, c in client.items():
        found = _nearest([(c, *place[c])], connected, 3) if c in place else []
        expected += [(request, *row[1:]) for row in found] or [(request, 1, None, None)]
    assert Counter(map(tuple, rows)) == Counter(expected)


def _check_plan(plan, requests, staff, as_of):
    """Every request, in line, has two installers it may have, and no earlier day had two of them free."""
    hired = {t: day for t, day in staff if day <= as_of}
    done = defaultdict(Counter)
    days = [d for d in (as_of + timedelta(n) for n in range(1, 4000)) if d.weekday() < 5][1:]
    assert sorted(plan) == sorted(r for r, _ in requests)
    for request, asked in sorted(requests, key=lambda r: (r[1], r[0])):
        planned, crew = plan[request]
        allowed = {t for t, day in hired.items() if day <= asked}
        allowed = allowed if len(allowed) >= 2 else set(hired)
        assert planned in days and len(set(crew)) == 2 and crew == sorted(crew) and set(crew) <= allowed
        for day in days[:days.index(planned)]:
            assert sum(done[day][t] < 3 for t in allowed) < 2
        done[planned].update(crew)
        assert max(done[planned].values()) <= 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_visit_plan_leaves_no_crew_idle(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    plan = {r[0]: (r[1], r[2]) for r in jobs.plan_open_visits(spark, source).collect()}
    requests = [(r["soumission_id"], r["date_soumission"]) for r in jobs.installation_backlog(spark, source).collect()]
    staff = [(r["id"], r["created_at"].date()) for r in read_source(spark, source, "techniciens").collect()]
    _check_plan(plan, requests, staff, AS_OF)


def test_visit_plans_of_random_staff(spark):
    draw = random.Random(11)
    no_visits = spark.createDataFrame([], "soumission_id string, date_planifiee date, date_realisation date")
    for installers in (0, 1, 2, 3, 7, 12):
        days = [date(2025, 1, 1) + timedelta(draw.randrange(12)) for _ in range(150 + installers)]
        staff = [(f"t{i:02d}", days[150 + i]) for i in range(installers)]
        requests = [(f"r{i:03d}", days[i]) for i in range(150)]
        plan = visits.plan_open_visits(
            spark.createDataFrame([(r, "c", d) for r, d in requests], "id string, client_id string, date_soumission date"), no_visits,
            spark.createDataFrame([(t, datetime(d.year, d.month, d.day, 23, 59)) for t, d in staff], "id string, created_at timestamp_ntz"), AS_OF)
        found = {r[0]: (r[1], r[2]) for r in plan.collect()}
        if installers < 2:
            assert len(found) == 150 and set(found.values()) == {(None, None)}
        else:
            _check_plan(found, requests, staff, AS_OF)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_subscribers_equal_brute_force(spark):
    """Short random names of few letters, many of them in one place; all are made up for the test."""
    draw = random.Random(3)
    people = []
    for i in range(400):
        name = ["".join(draw.choices("abc", k=draw.randrange(1, 6))) for _ in range(2)]
        place = (6.4, 2.5) if i % 2 else (6.4 + draw.random() / 100, 2.5 + draw.random() / 100)
        people.append((f"p{i:03d}", *name, *place))
    columns = "id string, nom string, prenom string, latitude double, longitude double"
    got = {(r[0], r[1]): (r[2], r[3]) for r in nearby.similar_subscribers(spark.createDataFrame(people, columns)).collect()}
    expected = {}
    for a in people:
        for b in people:
            if a[0] < b[0] and (m := _metres(a[3:], b[3:])) <= 100 and (n := _edits(" ".join(a[1:3]), " ".join(b[1:3]))) <= 2:
                expected[a[0], b[0]] = (n, round(m))
    assert got == expected


def test_no_table_of_subscribers_is_sent_to_every_machine(spark, sf_medium):
    found = nearby.similar_subscribers(read_source(spark, sf_medium, "abonnes"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_names_are_compared_without_case_accents_and_surrounding_space(spark):
    people = [("a", " ADJOVI ", "Élodie", 6.4, 2.5), ("b", "adjovi", "Élodie\t", 6.4, 2.5), ("c", "adjovi", "elodie", 0.0, 0.0),
              ("d", None, "elodie", 6.4, 2.5), ("e", "Adjovi", "Benoît", 6.4, 2.5)]
    found = nearby.similar_subscribers(spark.createDataFrame(people, "id string, nom string, prenom string, latitude double, longitude double"))
    assert [tuple(r) for r in found.collect()] == [("a", "b", 0, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrections_are_logged_and_final(spark, data_root, folder, tmp_path):
    source, corrected = f"{data_root}/{folder}", str(tmp_path / "corrected")
    assert_same_rows(jobs.correct_source_values(spark, source, corrected), corrections.CORRECTIONS_SQL, source)
    for table, column in [("soumissions", "statut"), ("paiements", "type_paiement"), ("boxes", "modele"), ("feedback", "client_id")]:
        before, after = (read_source(spark, d, table).drop(column) for d in (source, corrected))
        assert before.count() == after.count() and before.exceptAll(after).count() == 0
    again = {**Sources(spark, source).all(), **{t: read_source(spark, corrected, t) for t in ("soumissions", "paiements", "boxes", "feedback")}}
    assert corrections.correct_source_values(spark, again, str(tmp_path / "again")).count() == 0


def test_missed_visits_alert_once_however_the_stream_is_cut(spark, tmp_path):
    first = date(2025, 3, 1)
    visits_seen = {  # planned day and day done, counted from the first
        "on time": (3, 3), "early": (6, 1), "late": (2, 5), "never": (4, None), "last day": (8, None), "long late": (1, 8), "day before": (7, None)}
    events = [(v, f"request {v}", e, d) for v, days in visits_seen.items() for e, d in zip(("planned", "done"), days) if d is not None]
    events = sorted(events + [(None, None, "day", d) for d in range(9)], key=lambda e: e[3])
    expected = {v: first + timedelta(p) for v, (p, d) in visits_seen.items() if p < 8 and (d is None or d > p)}
    for name, cuts in {"whole": [0, len(events)], "days": [0, 3, 6, 10, 13, len(events)]}.items():
        root, counts = str(tmp_path / name), []
        for low, high in zip(cuts, cuts[1:]):
            rows = [(v, r, e, first + timedelta(d)) for v, r, e, d in events[low:high]]
            spark.createDataFrame(rows, visit_stream.EVENTS).coalesce(1).write.mode("append").parquet(f"{root}/landing")
            alerts = visit_stream.missed_visits(spark, f"{root}/landing", f"{root}/alerts", f"{root}/progress").collect()
            counts.append(len(alerts))
        assert sorted(map(tuple, alerts)) == sorted((v, f"request {v}", p, p + timedelta(1)) for v, p in expected.items())
        assert name == "whole" or 0 < counts[2] < len(expected)


def test_visits_are_followed_as_a_table_not_one_by_one(spark):
    events = spark.createDataFrame([("v", "r", "planned", date(2025, 3, 1)), (None, None, "day", date(2025, 3, 2))], visit_stream.EVENTS)
    first = visit_stream.follow_visits(spark.createDataFrame([], visit_stream.FOLLOWED), events, date(2025, 3, 2))
    assert "Python" not in (plan := first._jdf.queryExecution().executedPlan().toString()) and "Pandas" not in plan
    assert [r["installation_id"] for r in first.where("due").collect()] == ["v"]
    assert visit_stream.follow_visits(first, events.limit(0), date(2025, 3, 3)).where("due").count() == 0


def test_a_search_opens_few_cubes_in_a_dense_town(spark, monkeypatch):
    """However many subscribers live around a client, each step compares it with few cubes."""
    opened, narrow_down = [], nearby._narrow_down

    def counted(frontier, cubes, *rest):
        opened.append(frontier.join(cubes, "parent").count())
        return narrow_down(frontier, cubes, *rest)

    monkeypatch.setattr(nearby, "_narrow_down", counted)
    columns = "client_id string, latitude double, longitude double"
    town = spark.createDataFrame([(f"{i}-{j}", 6.3 + i * 0.0003, 2.4 + j * 0.0003) for i in range(80) for j in range(80)], columns)
    found = nearby.nearest_subscribers(town.where("client_id = '40-40'"), town, 3).collect()
    assert len(found) == 3 and max(r["distance_m"] for r in found) == 33
    assert max(opened) < 250
