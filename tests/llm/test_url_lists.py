"""Dated URL lists against a replay of all changes in plain Python; lists and captures are invented."""

import random
from datetime import datetime, timedelta

from tallyscope.llm.url_lists import judge_captures


def replay(entries, host, at):
    """Names of the lists that block a host at a time."""
    blocking = []
    for name in {e[0] for e in entries}:
        state = {}
        for _, domain, action, change, when in sorted((e for e in entries if e[0] == name and e[1] and e[4] and at and e[4] <= at), key=lambda e: (e[4], e[3], e[2])):
            state[domain.lower()] = action if change == "add" else None
        matching = [d for d, action in state.items() if action and host and (host == d or host.endswith("." + d))]
        if matching and state[max(matching, key=len)] == "block":
            blocking.append(name)
    return sorted(blocking)


def test_equals_a_replay_of_the_lists(spark):
    draw = random.Random(9)
    day = lambda: datetime(2021, 1, 1) + timedelta(days=draw.randrange(12))
    names = ["com", "a.com", "b.a.com", "c.b.a.com", "x.org", "aa.com", "A.com"]
    entries = [(draw.choice("pqr"), draw.choice(names), draw.choice(["block", "block", "allow"]), draw.choice(["add", "add", "remove"]), day()) for _ in range(60)]
    entries += [("p", None, "block", "add", day()), ("p", "x.org", "block", "add", None), entries[0]]
    hosts = ["a.com", "b.a.com", "d.c.b.a.com", "x.org", "aa.com", "y.z"]
    captures = [(k, f"http://user@{(h := draw.choice(hosts)).upper()}:80/p?q#f", h, day()) for k in range(150)]
    captures += [(150, "no address", None, day()), (151, None, None, day()), (152, "http://a.com", "a.com", None), (152, "http://a.com", "a.com", None), (153, "ftp://a.com./", "a.com", day())]
    frame = spark.createDataFrame([(k, u, t, "x") for k, u, _, t in captures], "page_id int, url string, fetched_at timestamp, host string")
    lists = spark.createDataFrame(entries, "list_name string, host string, action string, change string, changed_at timestamp")
    found = sorted(judge_captures(frame, lists, ["page_id"]).collect(), key=lambda r: r.page_id)
    assert [(r.page_id, r.host, r.blocked_by, r.blocked) for r in found] == [
        (k, h, replay(entries, h, t), bool(replay(entries, h, t))) for k, _, h, t in captures
    ]
    assert judge_captures(frame, lists.limit(0), ["page_id"]).where("blocked").count() == 0
