"""Small landing tables of edge-case rows. All data is synthetic and used only for tests."""

import datetime as dt
import json
import random
from functools import partial

DRUGS = [
    "velquorin",
    "orquenol",
    "morquenol",
    "thuzamel",
    "pelzuvine",
    "kivrastam",
    "aba",
    "ababa",
    "x",
    "(+)-zor_ax 5%",
    "[11c]bre.ki",
    "øzekabapraze",
    "β-𝛽quanide",
    "velquorim",
    "dravuxane depot",
    "dravuxane",
    *(f"filler{letter}mazet" for letter in "bcdfghjklm"),
]
WORDS = [
    "relapse",
    "children",
    "randomised",
    "trial",
    "sleep",
    "quality",
    "night",
    "workers",
    "of",
    "of",
    "in",
    "étude",
    "試験",
    "x²",
    "cafe\u0301",
    "velqorin",
    "velquorrin",
    "velquoirn",
    "øzekabaprazé",
    "abababa",
    "a_b",
    '"quoted"',
    "a, ]b",
    "back\\slash",
    "line\nbreak",
    "cr\r\nlf",
    "lone\rcr",
    "thuza\\xC3mel",
    "}",
]
JOURNALS = [
    *["Hub Journal"] * 8,
    "The Hub Journal.",
    "A & B",
    "a and b",
    "The A&B",
    "the",
    "...",
    "& ",
    "Zeta\\xc3",
    " Zeta\u3000",
    "Éclair",
    "𝛽 letters",
    "\uffee wide",
    "quellhaven clinical letters",
    "NA",
    "",
    None,
]
DATES = [
    "2020-01-03",
    "01/03/2020",
    "25/05/2020",
    "3/3/2021",
    "9 MARCH 2021",
    " 2021-01-02 ",
    "2019-01-03",
    "2020-02-29",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2024-01-01",
    "31/12/2023",
    "1 May 2024",
    "2021-02-29",
    "0000-01-01",
    "2020-1-3",
    "in press",
    "NA",
    "",
    None,
]
BLANKS = [None, "", "NA", "n/a", " \t", "\u2003\x1c", "\\xc2\\xad", " NA", "Null"]
CODES = [
    "K05AX",
    "k05ax ",
    " K05BB",
    "K06AA01",
    "A01AA",
    "B02",
    "123",
    "É01AA",
    "NA",
    "",
    None,
]

START_TIMESTAMP = dt.datetime(2019, 12, 29, 23, 59, 59, 999999, dt.timezone.utc)
OFFSETS = [
    dt.timedelta(days, microseconds=micros)
    for days in (-20000, 0, 2, 7, 365, 366, 900)
    for micros in (0, 1)
]


def generate_tables(seed):
    """Generate all tables, each with shuffled rows and non-contiguous IDs."""
    rng = random.Random(seed)
    titles = _random_titles(rng)
    nodes, links = _random_graph(rng, titles)
    tables = {
        "raw_drugs": _random_drug_list(rng, [*DRUGS[:-1], "nevermentioned"]),
        "raw_drugs_next": _random_drug_list(rng, [*DRUGS[2:], "sleep", "newcomer"]),
        "raw_publications": [
            (
                row_no,
                *_random_record(rng, titles),
                rng.choice(["a.csv", "A.csv", "b.csv"]),
                _random_timestamp(rng),
            )
            for row_no in [*_random_ids(rng, 420), 2**40]
        ],
        "raw_trials": [
            (row_no, *_random_record(rng, titles), _random_timestamp(rng))
            for row_no in _random_ids(rng, 150)
        ],
        "publication_files": [
            (file_no, *file, _random_timestamp(rng))
            for file_no, file in zip(_random_ids(rng, 60), _random_files(rng, titles))
        ],
        "saved_nodes": nodes,
        "saved_links": links,
        "mention_requests": 2
        * [
            (1, None),
            (2, []),
            (3, [None]),
            (4, ["velquorin", "velquorin", "Velquorin", " aba", None, ""]),
            (5, DRUGS),
        ],
    }
    tables["raw_publications"].append(
        (2**41, "1", titles[0], None, "only on a copy", "late.csv", None)
    )
    for row_no, day in ((2**42, 2), (2**43, 3)):
        fetched_at = dt.datetime(2020, 1, day, 23, tzinfo=dt.timezone.utc)
        tables["raw_publications"].append(
            (row_no, None, None, "03/01/2020", None, "late.csv", fetched_at)
        )
    tables["raw_trials"].append(
        (-(2**41), "T", " ", None, "only on an untitled trial", None)
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_ids(rng, n):
    return rng.sample(range(-n, 3 * n), n)


def _random_timestamp(rng):
    return START_TIMESTAMP + rng.choice(OFFSETS) if rng.random() < 0.9 else None


def _random_titles(rng):
    titles = ["velquorin and morquenol in children"]
    for _ in range(130):
        parts = rng.sample(WORDS, rng.randint(1, 9)) + rng.sample(
            DRUGS[: rng.randint(4, len(DRUGS))], rng.randint(0, 3)
        )
        titles.append(" ".join(rng.sample(parts, len(parts))))
    titles += [f"{title} {rng.choice(WORDS)}" for title in titles[:40]]
    titles += [
        " ".join([*DRUGS[:9], *(f"w{i}" for i in range(length))])
        for length in (22, 27, 30, 33, 60, 66)
    ]
    return [*titles, "?!"]


def _add_noise(rng, text):
    prefix = rng.choice(["", "", " ", "\xa0\n"])
    suffix = rng.choice([""] * 5 + ["\t", " \\xEF"])
    return prefix + rng.choice([text, text, text.upper()]) + suffix


def _random_record(rng, titles):
    """Generate a raw record. About a third of records share one title, which skews the data."""
    random_value = rng.random()
    title = (
        rng.choice(BLANKS)
        if random_value < 0.06
        else _add_noise(rng, titles[0] if random_value < 0.4 else rng.choice(titles))
    )
    source_id = (
        rng.choice(BLANKS)
        if rng.random() < 0.1
        else _add_noise(rng, f"id{rng.randint(0, 900)}")
    )
    return source_id, title, rng.choice(DATES), rng.choice(JOURNALS)


def _random_drug_list(rng, names):
    entries = [*(_add_noise(rng, name) for name in names + names[:5]), *BLANKS[:7]]
    return [
        (row_no, rng.choice(CODES), name)
        for row_no, name in zip(_random_ids(rng, len(entries)), entries)
    ]


def _random_files(rng, titles):
    for index in range(4):
        records = [
            _random_record(
                rng, [f"{title} filed" for title in titles[:30]] + titles[:10]
            )
            for _ in range(24)
        ]
        csv_rows = (
            ",".join('"' + (field or "").replace('"', '""') + '"' for field in record)
            for record in records[:12]
        )
        json_objects = (
            json.dumps(dict(zip(("id", "title", "date", "journal"), record)))
            for record in records[12:]
        )
        yield f"{index}.csv", "id,title,date,journal\n" + "\r\n".join(csv_rows)
        yield f"{index}.json", "[" + "".join(
            f"{text},\n" for text in json_objects
        ) + "]"
    yield from MALFORMED_FILES


HEADER = "id,title,date,journal"

# Deliberately malformed or unusual input files.
MALFORMED_FILES = [
    ("upper.CSV", f"{HEADER}\n1,a,,"),
    ("notes.txt", None),
    ("null.csv", None),
    ("blank.json", " \t\r\n"),
    ("only mark.csv", "\ufeff"),
    ("header.csv", HEADER),
    (
        "marked.csv",
        '\ufeff\n"journal",extra,date,title,id,id\r\n\r\nJ,e,1/2/2003,5" pipe,7,8\r\nshort\n""\n \nNA,,,"NA",a\rb',
    ),
    ("cut.csv", f'{HEADER}\n1,"cut off'),
    ("after quote.csv", f'{HEADER}\n1,"a"b,,'),
    ("surplus.csv", f"{HEADER}\n1,a,,,"),
    ("both faults.csv", "id,title\n1,2,3"),
    ("lacking.csv", "id,Title,date,journal\n1,a,,"),
    ("none.json", "[ ]"),
    ("tight comma.json", '[{"id": 1},]'),
    ("object.json", '{"id": 1}'),
    ("mixed.json", '[{"id": 1}, null]'),
    ("trailing.json", '[{"id": 1}] x'),
    ("constant.json", '[{"id": NaN}]'),
    ("control.json", '[{"title": "a\nb"}]'),
    ("deep.json", "[" * 100_000),
    (
        "values.json",
        '\ufeff[{"id": 12345678901234567890123, "title": "NA", "date": 20200101, "journal": {"title": "x"}, },'
        '{"id": 1.0, "title": "first", "title": "a, ]b \\ud835\\udefd", "Date": "x", "journal": true}, {"id": -0}, {}]',
    ),
]


def _random_graph(rng, titles):
    """Generate a graph of edge cases.

    It includes high-degree nodes, duplicate and null names, a chain, a disconnected component, isolated nodes
    and every kind of invalid link.
    """
    ids = iter(_random_ids(rng, 300))
    random_date = partial(
        rng.choice,
        [
            None,
            dt.date(1, 1, 1),
            dt.date(2015, 1, 1),
            dt.date(2016, 2, 29),
            dt.date(2017, 3, 3),
        ],
    )
    drugs = [
        (next(ids), 4, name, rng.choice(CODES))
        for name in [*DRUGS[:20], "velquorin", "orquenol", None, ""]
    ]
    journal_names = [
        "hub journal",
        "hub journal",
        "quellhaven clinical letters",
        "a & b",
        None,
        *"stuvw",
    ]
    journals = [(next(ids), 3, name) for name in journal_names]
    documents = [
        (
            next(ids),
            rng.choice([1, 2]),
            None,
            None,
            title,
            random_date(),
            rng.choice(["007", None]),
        )
        for title in [*titles[:70], titles[0], titles[0], None, None, None]
    ]
    extra_nodes = [
        (next(ids), 4, "pelzuvine"),
        (next(ids), 3, "unlinked"),
        (next(ids), 9, "kivrastam"),
    ]

    links = [
        (1, rng.choice(journals[:1] * 5 + journals)[0], node[0])
        for node in documents[3:] + documents[:20]
    ]
    links += [
        (2, a[0], b[0])
        for a in drugs
        for b in documents
        if a[2] and a[2] in (b[4] or "") and rng.random() < 0.9
    ]
    links += [(2, rng.choice(drugs)[0], rng.choice(journals)[0]) for _ in range(130)]
    endpoint_ids = [
        node[0] for node in drugs + journals + documents + extra_nodes[2:]
    ] + list(range(900, 930))
    links += [
        (
            rng.choice([0, 1, 2, 2, 3]),
            rng.choice(endpoint_ids),
            rng.choice(endpoint_ids),
        )
        for _ in range(120)
    ]

    for prev_drug_id, length in ((drugs[5][0], 3), (None, 2)):
        for _ in range(length):
            drug_id, doc_id = next(ids), next(ids)
            extra_nodes += [
                (drug_id, 4, f"chain{drug_id}"),
                (doc_id, 1, None, None, f"on chain{drug_id}"),
            ]
            links += [
                (2, endpoint_id, doc_id)
                for endpoint_id in (prev_drug_id, drug_id)
                if endpoint_id is not None
            ]
            prev_drug_id = drug_id
    link_rows = [
        (link_no, *link, random_date())
        for link_no, link in zip(_random_ids(rng, 100_000), links)
    ]
    return drugs + journals + documents + extra_nodes, link_rows
