"""Carrier load, causes of delays, undelivered orders, the order mart and significance, against plain Python over single orders."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from math import comb

import pytest

from reviewscope import jobs
from reviewscope.plans.significance import chance_of_at_least
from tests.conftest import tables_dir
from tests.test_followups import FOLDERS, Tables, month, pct, rows


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def tables(spark, folder):
    return Tables(spark, folder)


def day(t):
    return t and t.date()


def test_carrier_load(spark, folder, tables):
    parcels = [(tables.people[o.customer_id].customer_state, day(o.order_delivered_carrier_date), day(o.order_delivered_customer_date), o.order_estimated_delivery_date)
               for o in tables.orders if o.customer_id in tables.people and o.order_delivered_carrier_date
               and (o.order_status == "shipped" or o.order_status == "delivered" and o.order_delivered_customer_date)]
    first, last = min(p[1] for p in parcels), max(p[1] for p in parcels)
    want = []
    for at in (first + dt.timedelta(i) for i in range((last - first).days + 1)):
        for state in {p[0] for p in parcels}:
            own = [p for p in parcels if p[0] == state and p[1] <= at]
            want.append((at, state, sum(p[1] == at for p in own), sum(p[1] == at and bool(p[2] and p[3] and p[2] > p[3]) for p in own),
                         sum(p[2] is None or p[2] > max(at, p[1]) for p in own)))
    assert rows(jobs.carrier_load(spark, tables_dir(folder))) == sorted(want, key=str)


def test_late_delivery_causes(spark, folder, tables):
    deadline = {}
    for i in tables.items:
        if i.shipping_limit_date:
            deadline[i.order_id] = max(deadline.get(i.order_id, dt.date.min), i.shipping_limit_date.date())
    orders, late, negative = Counter(), Counter(), Counter()
    for o in tables.delivered:
        if o.order_id not in tables.review or not o.order_delivered_customer_date:
            continue
        at = month(o.order_purchase_timestamp)
        orders[at] += 1
        gap = (o.order_delivered_customer_date.date() - o.order_estimated_delivery_date).days if o.order_estimated_delivery_date else 0
        if gap <= 0:
            continue
        cause = "unknown"
        if o.order_id in deadline and o.order_delivered_carrier_date:
            overrun = (o.order_delivered_carrier_date.date() - deadline[o.order_id]).days
            cause = "carrier" if overrun <= 0 else "seller" if overrun >= gap else "both"
        late[at, cause] += 1
        negative[at, cause] += tables.negative(o.order_id)
    want = [(*k, n, pct(n, orders[k[0]]), pct(negative[k], n)) for k, n in late.items()]
    assert want and rows(jobs.late_delivery_causes(spark, tables_dir(folder))) == sorted(want, key=str)


def test_undelivered_order_reviews(spark, folder, tables):
    groups = defaultdict(list)
    for o in tables.orders:
        step = ("delivered" if o.order_delivered_customer_date else "shipped" if o.order_delivered_carrier_date
                else "approved" if o.order_approved_at else "purchased")
        groups[o.order_status, step].append(o.order_id)
    bad = {k: sum(i in tables.review and tables.negative(i) for i in ids) for k, ids in groups.items()}
    reviewed = {k: sum(i in tables.review for i in ids) for k, ids in groups.items()}
    want = [(*k, len(ids), reviewed[k], bad[k], pct(bad[k], reviewed[k]), pct(bad[k], sum(bad.values()))) for k, ids in groups.items()]
    assert rows(jobs.undelivered_order_reviews(spark, tables_dir(folder))) == sorted(want, key=str)


def test_order_mart(spark, folder, tables, scratch_dir):
    def read(name):
        return set(spark.read.parquet(f"{tables_dir(folder)}/{name}.parquet").collect())
    english = {r.product_category_name: r.product_category_name_english for r in read("category_translation")}
    label = {p.product_id: english.get(p.product_category_name) or p.product_category_name or "uncategorized" for p in read("products")}
    payments, items, bought = defaultdict(list), defaultdict(list), defaultdict(list)
    for p in read("order_payments"):
        payments[p.order_id].append(p)
    for i in tables.items:
        items[i.order_id].append(i)
    for o in tables.orders:
        if o.customer_id in tables.people:
            bought[tables.people[o.customer_id].customer_unique_id].append((o.order_purchase_timestamp, o.order_id))

    def total(found):
        known = [x for x in found if x is not None]
        return sum(known, Decimal(0)) if known else None
    path = f"{scratch_dir}/mart"
    jobs.order_mart(spark, tables_dir(folder), path)
    got = {r.order_id: r for r in jobs.order_mart(spark, tables_dir(folder), path).collect()}  # replaces the first
    assert spark.read.parquet(path).count() == len(got) == len(tables.orders)
    for o in tables.orders:
        r, person, own, paid = got[o.order_id], tables.people.get(o.customer_id), items[o.order_id], payments[o.order_id]
        end = day(o.order_delivered_customer_date)
        assert (r.order_status, r.month) == (o.order_status, month(o.order_purchase_timestamp))
        assert (r.customer_unique_id, r.customer_state) == ((person.customer_unique_id, person.customer_state) if person else (None, None))
        assert r.purchase_number == (sorted(bought[person.customer_unique_id]).index((o.order_purchase_timestamp, o.order_id)) + 1 if person else None)
        assert r.expectation_gap == ((end - o.order_estimated_delivery_date).days if end and o.order_estimated_delivery_date else None)
        assert r.delivery_duration == ((end - o.order_purchase_timestamp.date()).days if end else None)
        lowest = min((p.payment_sequential for p in paid), default=None)
        assert r.payment_type == min((p.payment_type for p in paid if p.payment_sequential == lowest and p.payment_type), default=None)
        assert (r.payment_total, r.item_count) == (total(p.payment_value for p in paid), len(own))
        assert (r.price_total, r.freight_total) == (total(i.price for i in own), total(i.freight_value for i in own))
        assert r.sellers == sorted({i.seller_id for i in own}) and r.categories == sorted({label[i.product_id] for i in own if i.product_id in label})
        assert r.review_score == (tables.review[o.order_id][1].review_score if o.order_id in tables.review else None)


def exact_chance(k, drawn, negative, total):
    return float(Fraction(sum(comb(negative, x) * comb(total - negative, drawn - x) for x in range(k, min(drawn, negative) + 1)), comb(total, drawn)))


def test_chances_are_exact():
    small = [(k, n, bad, 12) for n in range(1, 13) for bad in range(13) for k in range(max(0, n + bad - 12), min(n, bad) + 1)]
    for case in [*small, (40, 300, 900, 9000), (25, 300, 900, 9000), (31, 300, 900, 9000), (300, 300, 900, 9000), (5000, 9000, 9500, 20000)]:
        assert chance_of_at_least(*case) == pytest.approx(exact_chance(*case), rel=1e-10), case
    assert chance_of_at_least(5000, 5000, 10 ** 6, 10 ** 8) == 0.0
    assert 0.49 < chance_of_at_least(10 ** 8, 10 ** 9, 10 ** 9, 10 ** 10) < 0.51


def test_segment_significance(spark, folder):
    got = jobs.segment_significance(spark, tables_dir(folder)).collect()
    m = jobs._m(spark, tables_dir(folder))
    pairs = {"seller": [(r.order_id, r.seller_id, r.review_score) for r in m.seller_pairs.collect()],
             "payment_type": [(r.order_id, r.payment_type, r.review_score) for r in m.paid.filter("expectation_gap <= 0").collect()]}
    for factor, found in pairs.items():
        bad = {o: s is not None and s <= 2 for o, _, s in found}
        groups = defaultdict(list)
        for o, segment, _ in found:
            groups[segment].append(bad[o])
        p = {s: exact_chance(sum(g), len(g), sum(bad.values()), len(bad)) for s, g in groups.items()}
        own = {r.segment: r for r in got if r.factor == factor}
        assert set(own) == set(groups)
        for s, r in own.items():
            q = min(x * len(p) / sum(y <= x * (1 + 1e-9) for y in p.values()) for x in p.values() if x >= p[s] * (1 - 1e-9))
            assert (r.orders, r.negative_orders) == (len(groups[s]), sum(groups[s]))
            assert (r.p_value, r.q_value) == (pytest.approx(p[s], rel=1e-9), pytest.approx(q, rel=1e-9))
    flagged = {("state", r.customer_state) for r in jobs.state_outliers(spark, tables_dir(folder)).collect() if r.status == "Above threshold"}
    assert {(r.factor, r.segment) for r in got if r.flagged and r.factor == "state"} == flagged
