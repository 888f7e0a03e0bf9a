"""Ring detection matches brute force, and moderation is idempotent. All accounts are synthetic."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from shelfscope.graph import rings
from shelfscope.graph.rings import RingRule, ring_members
from shelfscope.jobs.moderation import HELD, REJECTED, moderate_queue
from shelfscope.schema import GUEST_CUSTOMER, QUEUED_REVIEWS
from shelfscope.sources.store import Store
from tests.support import make_df, product, review, collect_rows, write_catalogue

ACTIVITY_SCHEMA = "asin string, customer_id string, review_date date, rating int"


def day(offset):
    return date(1969, 12, 20) + timedelta(offset)


def find_rings_brute_force(rows, rule):
    activity = defaultdict(list)
    for asin, account, review_date, rating in rows:
        activity[account] += (
            [(asin, rating, review_date)] if rating in rule.ratings else []
        )
    components = {account: {account} for account in activity}
    for left, right in combinations(activity, 2):
        shared_asins = (
            a[0]
            for a in activity[left]
            for b in activity[right]
            if is_coordinated_pair(a, b, rule)
        )
        if len(set(shared_asins)) >= rule.min_products:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    ring_by_account = {
        account: ring
        for account, ring in components.items()
        if len(ring) >= rule.min_accounts
    }
    return sorted((account, min(ring)) for account, ring in ring_by_account.items())


def is_coordinated_pair(left, right, rule):
    return left[:2] == right[:2] and abs((left[2] - right[2]).days) <= rule.max_days


@pytest.mark.parametrize(
    "rule, block_size, days",
    [(RingRule(), 1, 45), (RingRule(), 6, 40), (RingRule((5,), 1, 2, 2), 2, 20)],
)
def test_ring_detection_matches_brute_force(spark, rule, block_size, days):
    rng = random.Random(block_size)
    rows = [
        (f"P{rng.randrange(7)}", f"c{n}", day(offset), rng.choice([1, 3, 5, 5]))
        for n in range(260)
        for offset in rng.choices(range(days), k=rng.randint(2, 8) if n else 12)
    ]
    expected = find_rings_brute_force(rows, rule)
    assert len({ring_id for _, ring_id in expected}) > 1
    assert (
        collect_rows(
            ring_members(make_df(spark, ACTIVITY_SCHEMA, rows), rule, block_size)
        )
        == expected
    )


def test_review_bursts_and_large_rings_avoid_pair_explosion(spark, monkeypatch):
    """A self-join of all co-occurring accounts would produce over three billion rows."""
    candidate_counts = []
    original_links = rings._links

    def spy_on_links(pairs_df, activity_df, rule):
        candidate_counts.append(pairs_df.count())
        return original_links(pairs_df, activity_df, rule)

    def generate_reviews(prefix, num_accounts, asins_expr, day_expr):
        return (
            spark.range(num_accounts)
            .selectExpr(
                f"explode(array({asins_expr})) AS asin",
                f"'{prefix}' || id AS customer_id",
                "5 rating",
                "id",
            )
            .selectExpr("*", f"date_from_unix_date(int({day_expr})) AS review_date")
        )

    monkeypatch.setattr(rings, "_links", spy_on_links)
    day_in_week_expr = "pmod(xxhash64(id, asin), 7)"
    reviews_df = (
        generate_reviews(
            "flood", 60_000, "'hot', 'also hot', 'own' || id", day_in_week_expr
        )
        .union(generate_reviews("early", 3000, "'hot', 'a', 'b', 'c'", "pmod(id, 3)"))
        .union(
            generate_reviews("late", 3000, "'hot', 'a', 'b', 'c'", "10 + pmod(id, 3)")
        )
    )
    ring_sizes = collect_rows(ring_members(reviews_df).groupBy("ring_id").count())
    assert (
        ring_sizes == [("early0", 3000), ("late0", 3000)]
        and sum(candidate_counts) < 500_000
    )


def test_moderation_assigns_every_outcome_and_replay_is_idempotent(spark, tmp_path):
    stored_reviews = [
        review(10 * n, asin, "old", day(0)) for n, asin in enumerate("AB", 1)
    ]
    products = [product(n, asin) for n, asin in enumerate("ABC")]
    data_dir = write_catalogue(
        tmp_path / "in", products=products, customers=[("old",)], reviews=stored_reviews
    )
    store = Store.copy_of(spark, data_dir, f"{tmp_path}/store")
    # "old" links to "mid" and "mid" to "Zed", although their third product is not in the catalogue.
    cases = [
        (("gone", "old", day(0), 5), "invalid"),
        (("A", "old", day(0), 5), "repeat"),
        (("C", "old", day(90), 3), "held"),
        *(
            ((asin, account, day(offset), 5), "invalid" if asin == "gone" else outcome)
            for account, offset, outcome in [
                ("mid", 7, "held"),
                ("Zed", 14, "held"),
                ("late", 22, "published"),
                (GUEST_CUSTOMER, 7, "published"),
            ]
            for asin in ("A", "B", "gone")
        ),
        (("A", "mid", day(7), 5), "repeat"),
        (("A", "MID", day(7), 5), "published"),
        *(
            ((asin, account, day(1), 4), "invalid")
            for asin, account in [(None, "x"), ("A", "x" * 71)]
        ),
        *[(("A", "x", None, 4), "invalid")] * 2,
        (("A", "x", day(1), 6), "invalid"),
    ]
    queue_df = make_df(
        spark, QUEUED_REVIEWS.ddl, [(n, *row) for n, (row, _) in enumerate(cases)]
    )

    def build_expected_rows(published_as):
        outcomes = (
            published_as if outcome == "published" else outcome for _, outcome in cases
        )
        return [
            (n, outcome, "Zed" if outcome == "held" else None)
            for n, outcome in enumerate(outcomes)
        ]

    for published_as in ("published", "repeat"):
        result_df = moderate_queue(store, queue_df)
        assert collect_rows(
            result_df, "queue_id", "outcome", "ring_id"
        ) == build_expected_rows(published_as)
        tables = store.tables()
        assert collect_rows(tables["reviews"], "review_id") == list(
            zip([10, *range(20, 26)])
        )
    assert collect_rows(tables["reviews"])[2] == review(21, "A", "late", day(22))
    assert collect_rows(tables["customers"]) == list(
        zip([GUEST_CUSTOMER, "MID", "late", "old"])
    )
    assert (tables[HELD].count(), tables[REJECTED].count()) == (5, len(cases) - 5)
