"""Test that withdrawing a load matches running only the other loads. All dumps are synthetic."""

import random
from collections import Counter
from datetime import date, datetime

import pytest

from shelfscope.jobs import maintenance, staging
from shelfscope.jobs.load import load_dumps
from shelfscope.jobs.withdrawal import withdraw_load
from shelfscope.operators.integrity import dangling_keys
from shelfscope.schema import DELETE_REQUESTS, STAGED_REVIEWS, STORE_TABLES
from shelfscope.sources.store import Store
from tests.sample_dump import review_line, write_dumps
from tests.support import make_df, collect_rows


def make_product_record(
    product_id, asin, categories=(), links=(), authors=(), title="T"
):
    return product_id, asin, title, categories, links, authors


def make_random_load(seed):
    rng = random.Random(seed)

    def sample_ids(prefix, cardinality):
        return [
            f"{prefix}{rng.randrange(cardinality)}" for _ in range(rng.randint(0, 3))
        ]

    keys = [(rng.randrange(24), f"A{rng.randrange(30)}") for _ in range(20)]
    return [
        make_product_record(
            *key,
            sample_ids("Tag", 60),
            sample_ids("A", 30),
            sample_ids("c", 70),
            f"{seed} {i}",
        )
        for i, key in enumerate(keys)
    ]


def run_load(store, base_dir, load_id, records):
    lines = [
        line
        for product_id, asin, title, categories, links, authors in records
        for line in (
            *(f"Id: {product_id}", f"ASIN: {asin}", f"title: {title}"),
            *(
                f"similar: 0 {' '.join(links)}",
                f"|{'|'.join(categories)}",
                *map(review_line, authors),
            ),
        )
    ]
    dump_dir = write_dumps(base_dir / load_id, dump="\n".join(lines))
    load_dumps(store.spark, dump_dir, store.root.path(), load_id)
    (base_dir / load_id / "dump").unlink()


def simulate_sequential_loads(loads):
    products, categories, product_categories, links, reviews = (
        {},
        set(),
        set(),
        set(),
        [],
    )
    for records in loads:
        for product_id, asin, title, *_ in records:
            if asin not in products and all(
                product_id != row[0] for row in products.values()
            ):
                products[asin] = product_id, asin, title
        for _, asin, _, record_categories, record_links, authors in records:
            categories |= set(record_categories)
            if asin in products:
                product_categories |= {(asin, name) for name in record_categories}
                links |= {
                    (asin, target) for target in record_links if target in products
                }
                reviews += [(asin, author) for author in authors]
    customers = {(author,) for _, author in reviews}
    return list(
        map(
            sorted,
            (
                products.values(),
                zip(categories),
                product_categories,
                customers,
                reviews,
                links,
            ),
        )
    )


def collect_rows_by_natural_key(tables):
    product_categories = tables["product_categories"].join(
        tables["categories"], "category_id", "left"
    )
    return [
        collect_rows(tables["products"], "product_id", "asin", "title"),
        collect_rows(tables["categories"], "category_name"),
        collect_rows(product_categories, "asin", "category_name"),
        collect_rows(tables["customers"]),
        collect_rows(tables["reviews"], "asin", "customer_id"),
        collect_rows(tables["similar_products"]),
    ]


def test_loads_can_be_withdrawn_in_any_order_without_source_dumps(spark, tmp_path):
    store = Store.create(spark, f"{tmp_path}/store")
    loads = {
        load_id: make_random_load(load_id) for load_id in ("mon", "tue", "wed", "thu")
    }
    for load_id, records in loads.items():
        run_load(store, tmp_path, load_id, records)
    for load_id in ("tue", "mon", "wed", "thu"):
        before = store.tables()
        withdraw_load(store, load_id)
        del loads[load_id]
        after = store.tables()
        assert collect_rows_by_natural_key(after) == simulate_sequential_loads(
            loads.values()
        )
        assert after["categories"].subtract(before["categories"]).isEmpty()
        assert set(Counter(collect_rows(after["reviews"], "review_id")).values()) <= {1}
        if load_id == "tue":
            maintenance.compact(store, STORE_TABLES)


def test_withdrawal_preserves_ids_deletions_and_writes_from_other_jobs(spark, tmp_path):
    store = Store.create(spark, f"{tmp_path}/store")
    bad_load = [
        make_product_record(1, "A", ["Old"], authors=["x"]),
        make_product_record(2, "B"),
        make_product_record(3, "C"),
    ]
    run_load(
        store,
        tmp_path,
        "mistake",
        [*bad_load, make_product_record(4, "D", authors=["y"])],
    )
    later_load = [
        make_product_record(1, "N", ["New"], ["B"], ["n", "erased"]),
        make_product_record(2, "B", [], ["A"], ["b"], "U"),
    ]
    run_load(
        store,
        tmp_path,
        "later",
        [*later_load, make_product_record(3, "C"), make_product_record(4, "D")],
    )
    review_fields = "y", date(2020, 1, 1), 3, 0, 0, datetime(2025, 1, 1)
    staged_reviews = [(1, "A", *review_fields), (2, "D", *review_fields)]
    staging.append_reviews(store, make_df(spark, STAGED_REVIEWS.ddl, staged_reviews))
    delete_requests = make_df(
        spark, DELETE_REQUESTS.ddl, [("product", "C"), ("customer", "erased")]
    )
    maintenance.cascade_delete(store, delete_requests)

    assert collect_rows(
        withdraw_load(store, "mistake").drop("product_group", "salesrank")
    ) == [
        ("A", "removed", 2, None, None, 0, 0, 0),
        ("B", "replaced", 1, 2, "U", 0, 0, 1),
        ("D", "kept", 2, 4, "T", 0, 0, 1),
        ("N", "added", 0, 1, "T", 1, 1, 1),
    ]
    tables = store.tables()
    version = store.listing()["version"]
    assert collect_rows(tables["reviews"], "review_id", "customer_id") == [
        (3, "b"),
        (5, "y"),
        (6, "n"),
    ]
    assert collect_rows(tables["categories"]) == [(2, "New")]
    assert (
        collect_rows(tables["customers"]) == list(zip("bny"))
        and dangling_keys(tables).isEmpty()
    )

    assert set(collect_rows(withdraw_load(store, "mistake"), "change")) == {("kept",)}
    assert store.listing()["version"] == version
    with pytest.raises(ValueError, match="never ran"):
        withdraw_load(store, "never ran")
