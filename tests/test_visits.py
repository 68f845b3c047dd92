"""Sessions equal a plain loop over each visitor's requests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from quarry.plans.visits import visitor_sessions
from quarry.sources.schemas import LINES_SCHEMA
from tests.rows import frame

START = dt.datetime(2025, 6, 3, 23, 0)


def _line(host, agent, second, path="/a", size="10", referrer="-"):
    time = (START + dt.timedelta(seconds=second)).strftime("%d/%b/%Y:%H:%M:%S")
    return f'{host} - - [{time} -0400] "GET {path} HTTP/1.1" 200 {size} "{referrer}" "{agent}"'


def _visits(spark, lines, **options):
    return visitor_sessions(frame(spark, LINES_SCHEMA, [{"file_name": "x.gz", "line": l} for l in lines]), **options)


def test_gap_of_exactly_thirty_minutes_and_midnight(spark):
    rows = _visits(spark, [_line("h", "a b", s) for s in (0, 1800, 3600, 5401)]).orderBy("started").collect()
    assert [(r.requests, r.ended - r.started) for r in rows] == [(3, dt.timedelta(hours=1)), (1, dt.timedelta(0))]


def test_first_request_and_odd_lines(spark):
    """Made-up visitors: escaped quotes in a browser's name, sizes of '-', and lines cut short."""
    lines = [_line("h", 'x \\"y\\" z', 5, "/b", "-", "r2"), _line("h", 'x \\"y\\" z', 5, "/b", "7", "r1"),
             _line("h", 'x \\"y\\" z', 9, "/a"), _line("h", "", 5, "/q", "1", ""), _line("h", "a", 1)[:-1], "", _line("h", "a", 1, "/a b")]
    rows = {r.user_agent: r for r in _visits(spark, lines).collect()}
    assert set(rows) == {'x \\"y\\" z', ""}
    visit = rows['x \\"y\\" z']
    assert (visit.requests, visit.bytes, visit.entry_path, visit.referrer) == (3, 17, "/b", "r1")


def test_random_requests(spark):
    rng = random.Random(3)
    events = [(rng.choice("xyz"), rng.choice("ab"), rng.randrange(20_000), rng.choice(["/1", "/2"])) for _ in range(600)]
    found = {tuple(r) for r in _visits(spark, [_line(*e) for e in events], gap_seconds=70)
             .select("host", "user_agent", "started", "ended", "requests", "entry_path").collect()}
    given, want = defaultdict(list), set()
    for host, agent, second, path in events:
        given[host, agent].append((second, path))
    at = lambda second: START + dt.timedelta(seconds=second)
    for visitor, requests in given.items():
        visit = []
        for request in [*sorted(requests), (10 ** 6, None)]:
            if visit and request[0] - visit[-1][0] > 70:
                want.add((*visitor, at(visit[0][0]), at(visit[-1][0]), len(visit), visit[0][1]))
                visit = []
            visit.append(request)
    assert found == want
