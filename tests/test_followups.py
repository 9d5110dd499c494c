"""The follow-up analyses against plain Python that looks at every order on its own."""

import datetime as dt
import math
import unicodedata
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from reviewscope import jobs
from reviewscope.plans import adjusted, catalog, complaints
from reviewscope.schema import ORDER_REVIEWS
from tests.conftest import tables_dir

FOLDERS = ["sf0.001", "odd"]


def pct(k, n):
    return Decimal((20000 * k + n) // (2 * n)) / 100 if n else None


def mean(total, n):
    return Decimal((200 * total + n) // (2 * n)) / 100


def month(t):
    return dt.date(t.year, t.month, 1)


def later(m, by):
    return dt.date(m.year + (m.month - 1 + by) // 12, (m.month - 1 + by) % 12 + 1, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


class Tables:
    """A folder's tables as rows, with the populations of the analyses worked out one order at a time."""

    def __init__(self, spark, folder):
        def read(name):
            return spark.read.parquet(f"{tables_dir(folder)}/{name}.parquet").collect()
        self.orders = list({r.order_id: r for r in read("shop_orders")}.values())
        self.people = {r.customer_id: r for r in read("customers")}
        self.items = set(read("order_items"))
        self.delivered = [o for o in self.orders if o.order_status == "delivered"]
        self.review = {}
        for r in read("order_reviews"):
            key = (r.review_answer_timestamp is None, -(r.review_answer_timestamp - dt.datetime(1970, 1, 1)).total_seconds() if r.review_answer_timestamp else 0, r.review_id)
            if r.order_id not in self.review or key < self.review[r.order_id][0]:
                self.review[r.order_id] = (key, r)

    def negative(self, order_id):
        score = self.review[order_id][1].review_score
        return score is not None and score <= 2


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def tables(spark, folder):
    return Tables(spark, folder)


def test_seller_watch_history(spark, folder, tables):
    """With a smaller minimum, so that small tables flag sellers, too."""
    on_time = {o.order_id: o for o in tables.delivered if o.order_id in tables.review and o.order_delivered_customer_date
               and o.order_estimated_delivery_date and o.order_delivered_customer_date.date() <= o.order_estimated_delivery_date}
    pairs = {(i.order_id, i.seller_id) for i in tables.items if i.order_id in on_time}
    months = [month(o.order_purchase_timestamp) for o in tables.orders]
    windows, flags = {}, {}
    at = min(months)
    while at <= max(months):
        counts = defaultdict(lambda: [0, 0])
        for order_id, seller in pairs:
            if later(at, -11) <= month(on_time[order_id].order_purchase_timestamp) <= at:
                counts[seller][0] += 1
                counts[seller][1] += tables.negative(order_id)
        rated = {s: pct(k, n) for s, (n, k) in counts.items() if n >= 5}
        middle = sum(rated.values()) / len(rated) if rated else 0
        spread = math.sqrt(sum((r - middle) ** 2 for r in rated.values()) / (len(rated) - 1)) if len(rated) > 1 else math.inf
        windows[at], flags[at] = counts, {s for s, r in rated.items() if r > float(middle) + spread}
        at = later(at, 1)
    want = []
    for at, now in flags.items():
        before = flags.get(later(at, -1), set())
        for seller in now | before:
            n, k = windows[at].get(seller, (0, 0))
            change = ("ongoing" if seller in before else "new") if seller in now else "cleared" if n >= 5 else "unrated"
            want.append((at, seller, n, pct(k, n), change))
    m = jobs._m(spark, tables_dir(folder))
    assert rows(jobs.sellers_watch.seller_watch_history(m.orders, m.facts, m.items, min_orders=5)) == sorted(want, key=str)


def test_delivery_promise_backtest(spark, folder, tables):
    found = [(month(o.order_purchase_timestamp), tables.people[o.customer_id].customer_state, (o.order_delivered_customer_date.date() - o.order_purchase_timestamp.date()).days,
              (o.order_estimated_delivery_date - o.order_purchase_timestamp.date()).days, o.order_delivered_customer_date.date())
             for o in tables.delivered if o.order_delivered_customer_date and o.order_estimated_delivery_date and o.customer_id in tables.people]
    want = []
    for at, state in {x[:2] for x in found}:
        own = [x for x in found if x[:2] == (at, state)]
        history = sorted(x[2] for x in found if x[1] == state and x[4] < at)
        suggested = history[-(-95 * len(history) // 100) - 1] if history else None
        want.append((at, state, len(own), mean(sum(x[3] for x in own), len(own)), pct(sum(x[2] > x[3] for x in own), len(own)), suggested,
                     pct(sum(x[2] > suggested for x in own), len(own)) if history else None))
    assert rows(jobs.delivery_promise_backtest(spark, tables_dir(folder))) == sorted(want, key=str)


def test_open_order_late_risk(spark, folder, tables):
    today = max(o.order_purchase_timestamp for o in tables.orders).date()
    history, want = defaultdict(list), []
    known = [(o, tables.people[o.customer_id].customer_state) for o in tables.orders if o.customer_id in tables.people]
    for o, state in known:
        if o.order_status == "delivered" and o.order_delivered_customer_date and o.order_delivered_customer_date.date() <= today:
            history[state].append((o.order_delivered_customer_date.date() - o.order_purchase_timestamp.date()).days)
    for o, state in known:
        end = o.order_delivered_customer_date and o.order_delivered_customer_date.date()
        if o.order_estimated_delivery_date and o.order_status not in ("canceled", "unavailable") and (end > today if end else o.order_status != "delivered"):
            elapsed, promised = (today - o.order_purchase_timestamp.date()).days, (o.order_estimated_delivery_date - o.order_purchase_timestamp.date()).days
            longer = [d for d in history[state] if d > elapsed]
            risk = pct(sum(d > promised for d in longer), len(longer)) if longer else Decimal("100.00") if elapsed >= promised else None
            want.append((o.order_id, state, elapsed, promised, len(longer), risk))
    assert want and rows(jobs.open_order_late_risk(spark, tables_dir(folder))) == sorted(want, key=str)


def test_cohort_retention_value(spark, folder, tables):
    price = defaultdict(Decimal)
    for i in tables.items:
        price[i.order_id] += i.price or 0
    bought = defaultdict(lambda: defaultdict(Decimal))
    for o in tables.delivered:
        if o.customer_id in tables.people:
            bought[tables.people[o.customer_id].customer_unique_id][month(o.order_purchase_timestamp)] += price[o.order_id]
    last, want = max(m for b in bought.values() for m in b), []
    for cohort in {min(b) for b in bought.values()}:
        own = [b for b in bought.values() if min(b) == cohort]
        at, since, total = cohort, 0, Decimal(0)
        while at <= last:
            spent = sum((b[at] for b in own if at in b), Decimal(0))
            total += spent
            active = sum(at in b for b in own)
            want.append((cohort, since, len(own), active, pct(active, len(own)), spent.quantize(Decimal("0.01")), mean(int(total * 100), 100 * len(own))))
            at, since = later(at, 1), since + 1
    assert rows(jobs.cohort_retention_value(spark, tables_dir(folder))) == sorted(want, key=str)


def test_profile_sql_tables(spark, folder):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.profile_sql_tables(spark, tables_dir(folder)).collect()}
    names = [*catalog.publish_tables(spark, tables_dir(folder))]
    assert len(names) == 10 and {t for t, _ in got} == set(names)
    for name in names:
        found = spark.sql(f"SELECT * FROM {name}").collect()
        for i, column in enumerate(spark.table(name).columns):
            values = [r[i] for r in found]
            assert got[name, column] == (i + 1, len(found), values.count(None), len(set(values) - {None})), (name, column)


def test_profile_of_an_empty_table(spark):
    spark.createDataFrame([], "a int, b string").createOrReplaceTempView("nothing_here")
    assert rows(catalog.profile_columns(spark, ["nothing_here"])) == [("nothing_here", "a", 1, 0, 0, 0), ("nothing_here", "b", 2, 0, 0, 0)]


def plain_words(text):
    """Runs of letters and combining marks, in lower case."""
    kept = "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in text)
    return {w.lower() for w in kept.split(" ") if w}


def test_complaint_terms(spark):
    """Reviews made up for the test: accents, a combining mark, upper case, ties, an order in two categories."""
    texts = {"o1": "Não FUNCIONA, não! 3x", "o2": "nao funciona", "o3": "Café e café", "o4": None, "o5": "entrega não", "o6": "ótimo"}
    pairs = [("o1", "toys"), ("o2", "toys"), ("o3", "toys"), ("o3", "food"), ("o4", "toys"), ("o5", "food"), *[(f"g{i}", "food") for i in range(60)]]
    pairs += [(f"t{i}", "toys") for i in range(30)]
    score = {o: 1 if o in texts else 5 for o, _ in pairs}
    df = spark.createDataFrame([(o, c, score[o]) for o, c in pairs], "order_id string, category string, review_score int")
    reviews = spark.createDataFrame([(f"r{o}", o, 1, None, t, None, None) for o, t in texts.items()], ORDER_REVIEWS.struct)
    got = rows(complaints.category_complaint_terms(df, reviews))
    comments = {o: plain_words(t) for o, t in texts.items() if t and o in score}
    own, others = [comments[o] for o in ("o1", "o2", "o3")], [comments["o5"]]
    lifts = {w: pct(sum(w in c for c in own), 3) - pct(sum(w in c for c in others), 1) for w in set().union(*own)}
    want = [("toys", w, i, sum(w in c for c in own), pct(sum(w in c for c in own), 3), pct(sum(w in c for c in others), 1), lifts[w])
            for i, w in enumerate(sorted(lifts, key=lambda w: (-lifts[w], w))[:20], 1)]
    assert "café" in lifts and "café" in lifts and got == sorted(want, key=str)


def test_adjusted_rates_agree_with_a_direct_minimiser(spark, folder):
    m = jobs._m(spark, tables_dir(folder))
    levels = adjusted.order_levels(m.paid, m.customers, m.orders, m.items, m.products, m.translation)
    found = levels.collect()
    names = sorted({(f, level) for r in found for f in adjusted.FACTORS for level in r[f]}, key=str)
    place = {x: i + 1 for i, x in enumerate(names)}
    x = np.zeros((len(found), len(names) + 1))
    x[:, 0] = 1
    for i, r in enumerate(found):
        x[i, [place[f, level] for f in adjusted.FACTORS for level in r[f]]] = 1
    n, bad = np.array([r.n for r in found], float), np.array([r.negative for r in found], float)
    w, ridge = np.zeros(x.shape[1]), np.diag([0.0] + [0.0001] * len(names))
    for _ in range(100):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (n * p - bad) / n.sum() + ridge @ w
        w -= np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x / n.sum() + ridge, slope)
    got = {(r.factor, r.level): r for r in adjusted.adjusted_factor_rates(levels).collect()}
    assert set(got) == set(names)
    for factor, level in names:
        changed = x.copy()
        changed[:, [place[k] for k in names if k[0] == factor]] = 0
        changed[:, place[factor, level]] = 1
        assert got[factor, level].adjusted_rate == pytest.approx(100 * (n / (1 + np.exp(-changed @ w))).sum() / n.sum(), rel=0.002)
        has = x[:, place[factor, level]] > 0
        assert (got[factor, level].orders, got[factor, level].raw_rate) == (n[has].sum(), pytest.approx(100 * bad[has].sum() / n[has].sum()))


def test_adjusted_rates_without_negative_orders_are_the_raw_ones(spark):
    levels = spark.createDataFrame([(["Early"], [None], ["boleto"], [], 5, 0)], "delivery array<string>, state array<string>, payment_type array<string>, category array<string>, n long, negative long")
    assert {tuple(r)[2:] for r in adjusted.adjusted_factor_rates(levels).collect()} == {(5, 0.0, 0.0)}
