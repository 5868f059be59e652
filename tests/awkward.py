"""Synthetic input tables with mostly edge-case values and a hot key on a third of all rows.

The malformed JSON, invalid dates and misspelled firm names are intentional.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.tables import make_manifest, make_page_body

MISSING_VALUES = [None, "", "N/A", "n/a", "None"]
EDGE_CASE_DATES = [
    *MISSING_VALUES,
    *(
        "02160301",
        "20610301",
        "20160230",
        "20161301",
        "2016031",
        "2016-03-01",
        " 20160301",
    ),
    *(
        "20160301\n",
        "00000101",
        "00010101",
        "15821010",
        "99991231",
        "２０１６０３０１",
        "+2016031",
    ),
    *(
        "20031231",
        "20040101",
        "20260630",
        "20260701",
        "20261231",
        "20270101",
        "20163001",
    ),
]
EDGE_CASE_TEXTS = [
    *MISSING_VALUES,
    *(
        " padded ",
        'a "quoted", value',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "🌶 お徳用",
    ),
    *(" N/A", "#hash", '"', "long " * 5000),
]
FIELD_CHOICES = {
    "status": ["Terminated"] * 9
    + ["Ongoing", "Completed", "terminated", "Pending", None, ""],
    "classification": ["Class I", "Class II", "Class III"] * 3
    + ["Not Yet Classified", "CLASS I", "N/A", None],
    "voluntary_mandated": [
        "Voluntary: Firm initiated",
        "FDA Mandated",
        *MISSING_VALUES,
    ],
    "initial_firm_notification": ["Letter", "Fax", None],
    "reason_for_recall": [
        *(
            "Undeclared milk",
            "LISTERIA mono and undeclared soy",
            "fails to declare nuts",
        ),
        *(
            "may lead to illness",
            "misleading; élead",
            "Salmonella, listeria and lead",
            "arsenic",
        ),
        *(
            "dirty\negg",
            "dirty\r egg",
            "Loose cap, loose cap",
            "crème brûlée 100%",
            None,
            "",
        ),
    ],
    "recalling_firm": [
        *(
            "Acme, Inc.",
            "ACME inc",
            "acme",
            "Acne LLC",
            "Acnes",
            "Acnés Co",
            "Cme",
            "Acme Co Inc",
        ),
        *(
            "Inc",
            "...",
            "Bolt & Sons",
            "Blot & Sons",
            "Bolt Sonss",
            "Bolt ½",
            "A",
            "B",
            *MISSING_VALUES,
        ),
    ],
    "city": [
        "Springfield",
        "Springfield",
        "springfield",
        "Salem",
        "Dover",
        *MISSING_VALUES,
    ],
    "state": ["CA", "TX", "NY", "PR"] * 3
    + ["ca", " TX ", "new york", "Ontario", "é🌶", *MISSING_VALUES],
    "country": ["United States"] * 6 + ["usa ", "US", "united states", "Canada", None],
    "product_description": EDGE_CASE_TEXTS,
    "product_quantity": [
        "1,200 cases",
        "3 lbs",
        " 2.5LBS.",
        "12,34 oz",
        "7",
        "unknown",
        *MISSING_VALUES,
    ],
    "distribution_pattern": [
        "Nationwide",
        "CA, TX and Canada",
        "Sent to New York.",
        *MISSING_VALUES,
    ],
}
MALFORMED_BODIES = [
    "",
    "null",
    "[]",
    "<html>",
    '{"results": [{"recall_number": "cut',
    '{"results": {}}',
    '{"meta": {}}',
    '{"results": null}',
    '{"results": "[]"}',
    '{"results": []}',
    "{'results': []}",
    '{"results": [{}]} and more',
    '[{"results": [{}]}]',
    '{"results": [{}]}}',
    '{"results": [{}]',
]


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table except the default lookups."""
    rng = random.Random(seed)
    raw = [
        {"record_seq": seq, **_generate_record(rng)}
        for seq in rng.sample(range(5000), 900)
    ]
    labels = ["Allergen", "Listeria", "Other", "Unheard of", None]
    return {
        "raw_recalls": raw,
        "recall_updates": _generate_updates(rng),
        "api_responses": _generate_responses(rng),
        **_pulls(rng),
        "date_corrections": [
            {
                "recall_number": number,
                "recall_initiation_date": rng.choice(EDGE_CASE_DATES[1:]),
            }
            for number in ["N/A", *(f"R-{n}" for n in range(0, 600, 13))]
        ],
        "reason_reviews": [
            {
                "review_id": i,
                "record_seq": rng.randrange(1000),
                "category": rng.choice(labels),
            }
            for i in range(1500)
        ],
        "saved_selections": [
            {
                "selection_id": i,
                "states": rng.choice(
                    [None, [], [None], ["CA"], ["TX", "TX", "NY", None], ["*"]]
                ),
                "categories": rng.choice(
                    [None, None, [], ["Other", "Allergen"], ["listeria"]]
                ),
                "date_from": rng.choice(
                    [None, None, date(2016, 3, 1), date(2030, 1, 1)]
                ),
                "date_to": rng.choice([None, None, date(2016, 3, 1)]),
            }
            for i in range(25)
        ],
    }


def _generate_record(rng):
    start = date(2015, 1, 1) + timedelta(days=rng.randrange(4300))
    record = {column: rng.choice(values) for column, values in FIELD_CHOICES.items()}
    record["recall_number"] = rng.choice(
        [f"R-{rng.randrange(600)}"] * 9 + MISSING_VALUES[:3]
    )
    event_id = str(int(rng.paretovariate(0.4)))
    record["event_id"] = rng.choice(
        [event_id] * 15 + [f"00{event_id}", "9" * 19, "1 ", "x", None]
    )
    if rng.random() < 1 / 3:
        start = date(2016, 3, 1)
        hot_event = {"event_id": "5"}
        record |= rng.choice(
            [{"recall_number": "R-hot", **hot_event}] * 20 + [hot_event]
        )
    for column, offset_days in (
        ("recall_initiation_date", 0),
        ("center_classification_date", rng.randrange(-5, 40)),
        ("report_date", rng.randrange(-5, 400)),
        ("termination_date", rng.randrange(-40, 500)),
    ):
        valid_date = (start + timedelta(days=offset_days)).strftime("%Y%m%d")
        record[column] = (
            valid_date if rng.random() < 0.88 else rng.choice(EDGE_CASE_DATES)
        )
    return record


def _generate_updates(rng):
    start_time = datetime(2026, 7, 5, 12)
    updates = [
        {
            "update_id": i,
            "seen_at": start_time + timedelta(hours=12 * rng.randrange(90)),
        }
        | _generate_record(rng)
        for i in range(300)
    ]
    return updates + rng.sample(updates, 30)


def _generate_body(rng, num_records):
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_BODIES)
    results = [
        _generate_record(rng) | {"Status": "x", "extra": {"a": [1]}}
        for _ in range(num_records)
    ]
    results = [{key: row[key] for key in row if rng.random() < 0.9} for row in results]
    return rng.choice(
        [make_page_body(results), json.dumps({"results": results}, ensure_ascii=False)]
    )


def _pulls(rng):
    names = [
        f"{year}_page_{offset:06d}.json"
        for year in range(2010, 2022)
        for offset in (0, 3, 6)
    ]
    names += ["_page_.json", "old_page_1.json", "20160_page_0.json"]
    names += ["2016_PAGE_0.json", "notes.json"]
    default_bodies = {name: _generate_body(rng, rng.randrange(4)) for name in names}
    pages, manifests = [], []
    for pull_id in range(12):
        landed_files = names if pull_id == 3 else rng.sample(names, rng.randrange(14))
        for name in landed_files:
            body = (
                default_bodies[name] if rng.random() < 0.6 else _generate_body(rng, 3)
            )
            pages.append({"pull_id": pull_id, "file_name": name, "body": body})
        listed_paths = [f"data/raw/{name}" for name in landed_files[rng.randrange(2) :]]
        listed_paths += rng.choice(
            [[], [], [None, *listed_paths[:1]], ["2030_page_000000.json", "folder/"]]
        )
        if pull_id % 5 != 4:
            source = f"https://recalls.example/{pull_id % 3}"
            total = rng.choice([None, 0, 20])
            manifests.append(
                make_manifest(pull_id, rng.randint(1, 3), source, listed_paths, total)
            )
    return {"raw_pages": pages, "pull_manifests": [*manifests, make_manifest(99, 1)]}


def _generate_responses(rng):
    responses = []
    for run_id in range(6):
        is_flaky = run_id >= 3
        responses.append((run_id, None, 0, 2, 200, make_page_body([{}], total=7)))
        for year in range(2003, 2028):
            page_size = rng.choice([1, 2, 3])
            full_pages = rng.choice([25, 26, 28] if run_id == 2 else [0, 0, 1, 3])
            for page in range(full_pages + 1):
                request = (
                    run_id,
                    year,
                    page * page_size,
                    page_size if page == 0 else rng.choice([page_size, 9]),
                )
                last_response = rng.choice(
                    [(404, "{}"), (200, make_page_body([{}] * (page_size - 1)))]
                )
                if not is_flaky or rng.random() < 0.9:
                    full_response = (200, make_page_body([{}] * page_size))
                    responses.append(
                        request
                        + (full_response if page < full_pages else last_response)
                    )
                if is_flaky and rng.random() < 0.4:
                    status = rng.choice([200, 200, 200, 204, 301, 429, None])
                    responses.append(
                        (*request, status, rng.choice([None, *MALFORMED_BODIES]))
                    )
            responses.append((run_id, year, 1000 * page_size + 1, page_size, 500, None))
    columns = ("run_id", "range_year", "page_skip", "page_limit", "http_status", "body")
    return [
        {
            "response_id": i,
            "received_at": datetime(2026, 7, 1),
            **dict(zip(columns, response)),
        }
        for i, response in enumerate(responses)
    ]
