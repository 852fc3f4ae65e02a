"""Message decoding, checks, deduplication and alert linking against a brute-force model."""

from collections import Counter, defaultdict

import pytest

import brute_force as bf
from cardstream.operators import codec
from cardstream.plans import catalog
from cardstream.sources.tables import read_table


@pytest.fixture(scope="module", params=["mid", "odd"])
def feed(request, spark, tables_mid, tables_odd):
    tables = tables_mid if request.param == "mid" else tables_odd
    if tables is None:
        pytest.skip("no odd tables")
    rows = read_table(spark, tables, "txn_messages").collect()
    ledger_ids = {r[0] for r in read_table(spark, tables, "txn_ledger").select("transaction_id").collect()}
    return tables, rows, ledger_ids


def _by_position(df):
    return {(r["partition"], r["offset"]): r for r in df.collect()}


def _same_float(a, b):
    if a is None or b is None:
        return a is b
    return (a != a and b != b) or a == b


def test_decode_transactions(spark, feed):
    tables, rows, _ = feed
    got = _by_position(catalog.decode_transactions(spark, tables))
    assert len(got) == len(rows)
    for m in rows:
        fields, corrupt = bf.decode(m["value"])
        r = got[(m["partition"], m["offset"])]
        assert r["corrupt"] == corrupt
        for k in bf.FIELDS:
            assert _same_float(fields[k], r[k]) if k == "amount" else fields[k] == r[k], (k, m["value"])


def test_with_event_time(spark, feed):
    tables, rows, _ = feed
    got = _by_position(catalog.with_event_time(spark, tables))
    for m in rows:
        fields, _ = bf.decode(m["value"])
        r = got[(m["partition"], m["offset"])]
        assert r["timestamp"] == fields["timestamp"]
        assert (r["event_time"].replace(tzinfo=None) if r["event_time"] else None) == bf.event_time(fields["timestamp"])


def test_require_keys(spark, feed):
    tables, rows, _ = feed
    got = _by_position(catalog.require_keys(spark, tables))
    for m in rows:
        r = got[(m["partition"], m["offset"])]
        assert (list(r["missing_keys"]) if r["missing_keys"] is not None else None) == bf.missing_keys(m["value"])


def test_check_constraints_and_counts(spark, feed):
    tables, rows, _ = feed
    got = _by_position(catalog.check_constraints(spark, tables))
    expected = Counter()
    for m in rows:
        reason = bf.reject_reason(m["value"])
        r = got[(m["partition"], m["offset"])]
        assert r["reject_reason"] == reason, m["value"]
        assert r["valid"] == (reason is None)
        if reason is not None:
            expected[reason] += 1
    counts = {r["reject_reason"]: r["messages"] for r in catalog.reject_reason_counts(spark, tables).collect()}
    assert counts == dict(expected)
    assert set(counts) <= set(codec.REJECT_REASONS)
    rejected = catalog.rejected_messages(spark, tables).collect()
    assert len(rejected) == sum(expected.values())
    assert all(bf.reject_reason(r["value"]) == r["reject_reason"] for r in rejected)


def test_conform_and_valid(spark, feed):
    tables, rows, _ = feed
    conformed = _by_position(catalog.conform_types(spark, tables))
    valid = _by_position(catalog.valid_transactions(spark, tables))
    objects = [m for m in rows if bf.parse(m["value"]) is not None]
    assert len(conformed) == len(objects)
    for m in objects:
        want = bf.conformed(m["value"])
        r = conformed[(m["partition"], m["offset"])]
        assert {k: r[k] for k in bf.FIELDS} == want
        assert ((m["partition"], m["offset"]) in valid) == (bf.reject_reason(m["value"]) is None)


def _first_arrivals(rows):
    first = {}
    for m in sorted(rows, key=lambda m: (m["partition"], m["offset"])):
        if bf.reject_reason(m["value"]) is None:
            tid = bf.decode(m["value"])[0]["transaction_id"]
            first.setdefault(tid, m)
    return first


def test_first_arrival_and_new_transactions(spark, feed):
    tables, rows, ledger_ids = feed
    first = _first_arrivals(rows)
    got = {r["transaction_id"]: r for r in catalog.first_arrival(spark, tables).collect()}
    assert set(got) == set(first)
    for tid, m in first.items():
        assert (got[tid]["partition"], got[tid]["offset"]) == (m["partition"], m["offset"])
        want = bf.conformed(m["value"])
        assert {k: got[tid][k] for k in bf.FIELDS} == want
    new = {r["transaction_id"] for r in catalog.new_transactions(spark, tables).collect()}
    assert new == set(first) - ledger_ids


def test_assign_row_ids_laws(spark, feed, tables_mid):
    tables, rows, _ = feed
    ids = catalog.assign_row_ids(spark, tables).collect()
    stored_max = max(r[0] for r in read_table(spark, tables, "txn_ledger").select("id").collect())
    assert len({r["id"] for r in ids}) == len(ids)
    assert all(r["id"] > stored_max for r in ids)
    per_partition = defaultdict(list)
    for r in ids:
        per_partition[r["partition"]].append((r["offset"], r["id"]))
    for pairs in per_partition.values():
        pairs.sort()
        assert all(a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


def test_id_collisions(spark, feed):
    tables, rows, ledger_ids = feed
    groups = defaultdict(list)
    for m in rows:
        if bf.reject_reason(m["value"]) is None:
            c = bf.conformed(m["value"])
            groups[c["transaction_id"]].append(tuple(c[k] for k in bf.FIELDS))
    want = {tid: (len(v), len(set(v)), tid in ledger_ids) for tid, v in groups.items() if len(v) >= 2}
    got = {r["transaction_id"]: (r["messages"], r["variants"], r["in_ledger"])
           for r in catalog.id_collisions(spark, tables).collect()}
    assert got == want


def _expected_links(rows, ledger_ids):
    valid_ids = {bf.decode(m["value"])[0]["transaction_id"] for m in rows if bf.reject_reason(m["value"]) is None}
    out = {}
    for m in rows:
        cand = bf.alert_candidate(m["value"])
        if cand is not None:
            tid = bf.decode(m["value"])[0]["transaction_id"]
            out[(m["partition"], m["offset"])] = (tid, cand[0], cand[1], tid in ledger_ids or tid in valid_ids)
    return out


def test_link_alerts_and_above_threshold(spark, feed):
    tables, rows, ledger_ids = feed
    want = _expected_links(rows, ledger_ids)
    got = {(r["partition"], r["offset"]): (r["transaction_id"], r["amount"], r["alert_reason"], r["linked"])
           for r in catalog.link_alerts(spark, tables).collect()}
    assert got == want
    above = set()
    for m in rows:
        obj = bf.parse(m["value"])
        if obj is not None:
            a = obj.get("amount")
            if type(a) in (int, float) or a.__class__.__name__ == "Decimal":
                if float(a) == float(a) and float(a) > 3000.0:
                    above.add((m["partition"], m["offset"]))
    got_above = {(r["partition"], r["offset"]) for r in catalog.above_threshold(spark, tables).collect()}
    assert got_above == above


def test_ingest_counts_laws(spark, feed):
    tables, rows, ledger_ids = feed
    r = catalog.ingest_counts(spark, tables).first()
    first = _first_arrivals(rows)
    links = _expected_links(rows, ledger_ids)
    rejected = sum(bf.reject_reason(m["value"]) is not None for m in rows)
    inserted = len(set(first) - ledger_ids)
    assert r["received"] == len(rows)
    assert r["rejected"] == rejected
    assert r["inserted"] == inserted
    assert r["duplicates"] == len(rows) - rejected - inserted
    assert r["alert_candidates"] == len(links)
    assert r["alerts_linked"] == sum(v[3] for v in links.values())
    assert r["alerts_orphan"] == sum(not v[3] for v in links.values())


def test_late_arrivals(spark, feed):
    tables, rows, _ = feed
    want = defaultdict(lambda: [0, 0])
    for m in rows:
        if bf.reject_reason(m["value"]) is not None:
            continue
        event = bf.event_time(bf.decode(m["value"])[0]["timestamp"])
        log = m["log_time"].replace(tzinfo=None)
        delay = int(log.timestamp() // 1) - int(event.timestamp() // 1)
        if (log - event).total_seconds() > 3600:
            key = (m["partition"], log.date())
            want[key][0] += 1
            want[key][1] = max(want[key][1], delay)
    got = {(r["partition"], r["log_day"]): [r["late_messages"], r["max_delay_seconds"]]
           for r in catalog.late_arrivals(spark, tables).collect()}
    assert got == dict(want)
