"""Persons per day from a stream of client records, against plain Python over the records of each
day's end. The contact details are made up."""

import datetime
import random
from collections import Counter

import pytest

from tidyspark.operators.joined_groups import joining_times
from tidyspark.sources.tables import CLIENT_COLUMNS

SCHEMA = "rec_id long, exported_at timestamp_ntz, " + ", ".join(f"{c} string" for c in CLIENT_COLUMNS)


def groups(nodes, links):
    """The root of every node, found one link at a time."""
    root = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    return root


def client_rows(size, days, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(size):
        at = datetime.datetime(2025, 1, 1) + datetime.timedelta(days=i * days // size, minutes=i % 50)
        email = draw.choice([None, "bad", *[f"{p}{draw.randrange(size // 2)}@example.com" for p in ("p", "p", " P")]])
        phone = "06 99 99 99 99" if i % 40 == 0 else draw.choice([None, *[f"06 12 34 {draw.randrange(size // 2):04}"] * 3])
        own = {"email": email, "telephone": phone}
        rows.append((size - i, at, *[own.get(c) for c in CLIENT_COLUMNS]))
    return rows


def expected_persons(rows):
    """The smallest rec_id of each record's person, from equal e-mails and phones."""
    first, links = {}, []
    for rec_id, _, *values in rows:
        own = dict(zip(CLIENT_COLUMNS, values))
        email = (own["email"] or "").strip().lower()
        for key in (email if "@" in email else None, own["telephone"]):
            if key:
                links.append((rec_id, first.setdefault(key, rec_id)))
    return groups([r[0] for r in rows], links)


def expected_growth(rows):
    """Figures of each day from the persons among the records up to its end."""
    found, before, days = [], 0, {r[0]: r[1].date() for r in rows}
    for day in sorted(set(days.values())):
        first = {}
        for rec_id, person in expected_persons([r for r in rows if r[1].date() <= day]).items():
            first[person] = min(first.get(person, day), days[rec_id])
        new = sum(d == day for d in first.values())
        found.append((day, sum(d == day for d in days.values()), len(first), new, before + new - len(first)))
        before = len(first)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_joining_times_equal_components_at_every_moment(spark, seed):
    draw = random.Random(seed)
    links = [(max(p), draw.randrange(8), min(p)) for p in (draw.sample(range(60), 2) for _ in range(70))]
    links += [(i, 8 - i % 5, i - 1) for i in range(61, 90)] + [(i, i % 7, i - 2) for i in range(62, 90)]
    found = joining_times(spark.createDataFrame(links, "young int, time int, old int")).collect()
    assert max(Counter(r.young for r in found).values()) == 1
    for time in range(9):
        assert groups(range(90), [(r.young, r.old) for r in found if r.time <= time]) == groups(
            range(90), [(a, b) for a, t, b in links if t <= time])
        roots = groups(range(90), [(a, b) for a, t, b in links if t <= time])
        assert {r.young for r in found if r.time <= time} == {n for n, r in roots.items() if n != r}
