"""Server-log and payment jobs against their SQL statements, plus made-up edge cases."""

from __future__ import annotations

import pytest

from tidemill.plans import payments
from tidemill.streaming.payments import route_payments


# Made-up messages, one per classification rule.
GOOD = '{"event_id": "%s", "account_id": %s, "event_type": "login", "device": "%s", "location_country": "US", "event_timestamp": %s}'
EID = "a" * 32


def _msgs(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string")


def test_payment_routes(spark):
    # Made-up payment messages, including a cut-off one.
    values = ['{"amount": 899.99}', '{"amount": 900.00}', '{"amount": 900.01}', '{"amount": "950"}',
              '{"currency": "USD"}', '{"amount": null}', '{"amount": -5}', '{"amount": 1', '[1]']
    got = [r["route"] for r in route_payments(_msgs(spark, values)).orderBy("msg_offset").collect()]
    assert got == ["legit", "fraud", "fraud", "invalid", "invalid", "invalid", "legit", "invalid", "invalid"]


def _log(eid_n, country, secs):
    # Made-up log message with a fixed event id pattern.
    return GOOD.replace('"US"', f'"{country}"') % (f"{eid_n:032d}", "684", "ANDROID", str(secs))


@pytest.mark.parametrize("seed", range(3))
def test_groups_tie_long_chains_and_hubs(spark, seed):
    """Made-up links: a chain of 60, a hub, links to itself and the empty text, against a plain search."""
    import random

    from tidemill.operators.groups import connected_groups

    rng = random.Random(seed)
    names = [f"n{i}" for i in range(60)]
    rng.shuffle(names)
    links = [*zip(names, names[1:]), *(("hub", f"h{i}") for i in range(50)), ("self", "self"), ("", "é"), ("é", "É")]
    links = [pair if rng.random() < 0.5 else pair[::-1] for pair in links * 2]
    group = {name: {name} for pair in links for name in pair}
    for a, b in links:
        if group[a] is not group[b]:
            joined = group[a] | group[b]
            group.update(dict.fromkeys(joined, joined))
    found = connected_groups(spark.createDataFrame(links, "a string, b string"), "account", "ring")
    rows = [tuple(r) for r in found.collect()]
    assert sorted(rows) == sorted((name, min(members)) for name, members in group.items())


def test_fraud_rings_take_text_parties_only(spark):
    """Made-up payments: a quoted amount, a small one, a numeric party and a missing one do not tie accounts."""
    pay = lambda source, target, amount="950": f'{{"source": {source}, "target": {target}, "amount": {amount}}}'
    values = [pay('"a"', '"b"'), pay('"c"', '"b"'), pay('"d"', '"a"', '"950"'), pay('"e"', '"a"', "899.99"), pay("7", '"a"'),
              '{"source": "f", "amount": 950}', pay('"A"', '"A"'), pay('"A "', '""'), "cut off {", None]
    rows = payments.fraud_rings(_msgs(spark, values)).collect()
    assert {tuple(r) for r in rows} == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("A", "A", 1), ("A ", "", 2), ("", "", 2)}


@pytest.fixture()
def tables(spark, tmp_path):
    """Made-up tables, each a folder of several files: account 684 uses its registered device twice and another once."""
    day = 1_700_000_000
    messages = [_log(1, "US", day), _log(2, "DE", day + 50), _log(3, "US", day + 60).replace("ANDROID", "IOS"), '{"event_id": 1']
    _msgs(spark, messages).repartition(3).write.parquet(str(tmp_path / "server_logs.parquet"))
    _msgs(spark, ['{"amount": 899.99}', '{"amount": 900}', "{"]).repartition(3).write.parquet(str(tmp_path / "payment_msgs.parquet"))
    devices = spark.createDataFrame([("684", "ANDROID"), ("7", "IOS")], "account_id string, device string")
    devices.repartition(2).write.parquet(str(tmp_path / "registered_devices.parquet"))
    return str(tmp_path)


def test_payment_routing_of_a_table_of_several_files(spark, tables):
    rows = payments.run_payment_routing(spark, tables).orderBy("msg_offset").collect()
    assert [(r.msg_offset, r.route) for r in rows] == [(0, "legit"), (1, "fraud"), (2, "invalid")]
