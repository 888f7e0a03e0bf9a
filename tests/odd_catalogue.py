"""Generate a small random catalogue with ties, duplicates, hot keys, nulls and boundary values.

All data is synthetic, including the deliberately corrupted dump lines.
"""

import random
from datetime import date, datetime, timedelta

from shelfscope.schema import GUEST_CUSTOMER

# The last two sort differently by code point than by UTF-16 code unit.
ASINS = [
    "ZX00000001",
    "0000000007",
    "7",
    "a",
    "A",
    *(f"P{n}" for n in range(25)),
    "Ｚ",
    "😀" * 10,
]
NEW_ASINS = [f"N{n}" for n in range(14)]
CUSTOMERS = [GUEST_CUSTOMER, "c", "C", "it's", "é" * 70, *(f"C{n}" for n in range(12))]
GROUPS = ["Book", "book", "Vidéo", "Sem Grupo", "g" * 50]
TITLES = [
    "Plain",
    'a, "b"',
    " padded ",
    "back\\slash",
    "two\r\nlines",
    "a\u2028b",
    "x title: y",
]
TAGS = ["Root[1]", "General[2]", "General[3]", "general[2]", "A & B[4]", "海[5]"]
NEW_TAGS = [f"New[{n}]" for n in range(5)]
RANKS = [None, -(2**31), 0, 1, 1, 2, 3, 5, 8, 13, 2**31 - 1]
DAYS = [date(2023, 12, 1) + timedelta(days) for days in (0, 0, 0, 1, 29, 30, 31, 400)]


def generate_edge_case_rows(seed):
    """Return rows for every table, keyed by table name. Store tables satisfy their constraints."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_choice(values):
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def maybe_corrupt(value, *bad_values):
        return choice([None, *bad_values]) if rng.random() < 0.06 else value

    def make_review_fields():
        return (
            skewed_choice(CUSTOMERS),
            choice(DAYS),
            rng.randint(1, 5),
            choice([0, 3]),
            choice([0, 1, 4]),
        )

    shared_review_fields = [make_review_fields() for _ in range(25)] + [
        ("c", DAYS[0], 5, 2**31 - 1, 2**31 - 1)
    ]

    def make_staged_product(seq):
        tags = [
            maybe_corrupt(tag, "")
            for tag in rng.choices(TAGS + NEW_TAGS, k=rng.randint(0, 4))
        ]
        similar_asins = [
            maybe_corrupt(asin, "") for asin in rng.choices(ASINS + NEW_ASINS, k=2)
        ]
        return (
            seq,
            maybe_corrupt(rng.randint(28, 45)),
            maybe_corrupt(skewed_choice(NEW_ASINS + ASINS[:8]), "", "12345678901"),
            maybe_corrupt(choice(TITLES), ""),
            maybe_corrupt(choice(GROUPS), "", "g" * 51),
            maybe_corrupt(skewed_choice(RANKS), 2**31),
            maybe_corrupt(tags),
            maybe_corrupt(similar_asins),
        )

    def make_staged_review(seq):
        customer, day, rating, votes, helpful = choice(
            [make_review_fields(), choice(shared_review_fields)]
        )
        return (
            seq,
            maybe_corrupt(skewed_choice(ASINS), "", "N1", "12345678901"),
            maybe_corrupt(customer, "", "new", "c ", "é" * 71),
            maybe_corrupt(day, date(1, 1, 1)),
            maybe_corrupt(rating, 0, 6),
            maybe_corrupt(votes, -1, 2**31),
            maybe_corrupt(helpful, -(2**63)),
            datetime(2025, 2, 26) + timedelta(minutes=30 * rng.randint(0, 700)),
        )

    def make_queued_review(queue_id):
        return queue_id, *make_staged_review(queue_id)[1:5]

    return {
        "products": [
            (i, asin, choice(TITLES), skewed_choice(GROUPS), choice(RANKS) if i else 8)
            for i, asin in enumerate(ASINS)
        ],
        "categories": [(7 * i, name) for i, name in enumerate([*TAGS, "Unused[9]"])],
        "product_categories": sorted(
            {(skewed_choice(ASINS), 7 * skewed_choice(range(6))) for _ in range(90)}
        ),
        "customers": list(zip([*CUSTOMERS, "idle"])),
        "reviews": [
            (
                3001 * i,
                skewed_choice(ASINS[:-3]),
                customer,
                day,
                choice(["00:00:00", None]),
                *metrics,
            )
            for i in range(500)
            for customer, day, *metrics in [
                choice([make_review_fields(), choice(shared_review_fields)])
            ]
        ],
        "similar_products": sorted(
            {(skewed_choice(ASINS), skewed_choice(ASINS[::-1])) for _ in range(45)}
        ),
        "dump_lines": [
            (name, line_number, line)
            for name in [
                "B",
                "a",
                "a.1",
                "crawl 10",
                "crawl 9",
                *(f"é{n}" for n in range(7)),
            ]
            for line_number, line in enumerate(_generate_dump(rng), start=1)
        ],
        "staged_products": [
            make_staged_product(seq) for seq in rng.sample(range(-99, 999), 120)
        ],
        "staged_reviews": [
            make_staged_review(seq) for seq in rng.sample(range(2**40), 400)
        ],
        "delete_requests": [
            *[("product", "a")] * 2,
            ("product", ASINS[-1]),
            ("Product", "A"),
            ("customer", "c"),
            ("customer", "A"),
            ("category", "General[2]"),
            ("product", None),
            (None, "7"),
        ],
        "queued_reviews": list(
            map(make_queued_review, rng.sample(range(-50, 2**40), 400))
        ),
    }


def _generate_dump(rng):
    choice = rng.choice

    def make_review_line(rating=None):
        day = choice(["2020-1-2", "2020-01-03", "2020-1-4", "2021-2-29"])
        return (
            f"{choice(['', 'seen '])}{day} {choice(['cutomer', 'Customer'])}: {choice(CUSTOMERS)} rating:"
            f"{rating or rng.randint(1, 5)} votes: {choice([2, 2, -1])} helpful: {choice([0, 1, 9])}"
        )

    line_factories = [
        lambda: "title: " + choice(["", *TITLES]).replace("\n", ""),
        lambda: "group: " + choice(["", *GROUPS]),
        lambda: f"salesrank: {choice([*RANKS, '+4', '1.5', ''])}",
        lambda: " ".join(
            [choice(["similar: 2", "similar:3"]), *rng.sample(ASINS + NEW_ASINS, 3)]
        ),
        lambda: "|"
        + " | ".join(rng.choices(["", *TAGS, *NEW_TAGS], k=rng.randint(0, 3))),
        lambda: choice(
            ["", "noise Id: 3", "categories: 1", "reviews: total: 3 downloaded: 2"]
        ),
        make_review_line,
        make_review_line,
    ]
    invalid_lines = [
        "Id: x",
        "ASIN: other",
        "group: " + "g" * 51,
        "salesrank: 2147483648",
        make_review_line(7),
    ]
    lines = choice([[], ["# crawl", "similar: 1 a"]])
    for _ in range(rng.randint(0, 14)):
        asin = choice([ASINS[0], choice(ASINS), choice(NEW_ASINS)])
        lines += [
            f"Id: {rng.randint(20, 55)}",
            choice(line_factories[:6])(),
            f"ASIN: {asin}",
        ]
        lines += [choice(line_factories)() for _ in range(rng.randint(0, 12))]
    if rng.random() < 0.35:
        lines.insert(rng.randint(0, len(lines)), choice(invalid_lines))
    return [
        choice(["", "  ", "\t", "\u00a0"]) + line + choice(["", "\r"]) for line in lines
    ]
