"""Returns after discharge against a brute-force search, on encounters made up for the tests."""

import datetime as dt
import random

from cohortframe.operators.returns import next_encounters, returns_after_discharge

START = dt.datetime(2020, 1, 30)
WITHIN = dt.timedelta(days=30)


def made_up(seed=4, patients=40, encounters=900):
    """Invented encounters; one patient has a third of them, many start at the same time, some end before they start."""
    draw, starts, discharges = random.Random(seed), [], []
    for encounter in range(encounters):
        person = "p0" if encounter % 3 == 0 else f"p{draw.randrange(1, patients)}"
        at = START + dt.timedelta(hours=draw.randrange(0, 24 * 400, 6))
        starts.append((person, encounter, at, draw.random() < 0.5))
        if starts[-1][3]:
            discharges.append((person, encounter, at + dt.timedelta(hours=draw.randrange(-48, 24 * 20, 6))))
    return starts, discharges


def test_next_encounters(spark):
    starts, discharges = made_up()
    expected = set()
    for person, encounter, end in discharges:
        after = [(at, e, stay) for p, e, at, stay in starts if p == person and e != encounter and end < at <= end + WITHIN]
        expected.add((person, encounter, end, min(after, default=None)))
    found = next_encounters(
        spark.createDataFrame(discharges, "person_id string, encounter_id long, discharged_at timestamp_ntz"),
        spark.createDataFrame(starts, "person_id string, encounter_id long, started_at timestamp_ntz, admitted boolean"), WITHIN,
    )
    assert {(r.person_id, r.encounter_id, r.discharged_at, r.next and tuple(r.next)) for r in found.collect()} == expected


def test_limits_of_a_return(spark):
    end = START + dt.timedelta(days=1)
    starts = [("a", 1, START, True), ("a", 2, end, False), ("b", 3, START, True), ("b", 4, end + WITHIN, True), ("b", 5, end + WITHIN, False), ("c", 6, START, True), ("c", 7, end + WITHIN + dt.timedelta(seconds=1), True), ("d", 8, START, True)]
    stays = [("a", 1, end - dt.timedelta(hours=1)), ("a", 1, end), ("a", 1, None), ("b", 3, end), ("c", 6, end), ("d", 8, None), ("e", 9, end)]
    found = returns_after_discharge(
        spark.createDataFrame(stays, "person_id string, encounter_id long, discharged_at timestamp_ntz"),
        spark.createDataFrame(starts, "person_id string, encounter_id long, started_at timestamp_ntz, admitted boolean"),
    )
    assert sorted(map(tuple, found.collect())) == [("a", 1, end, None, None, None), ("b", 3, end, 4, end + WITHIN, True), ("c", 6, end, None, None, None)]
